"""Job settings. Each group validates its values on construction, before any data is read."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field, fields

# Maximum vocabulary size that can still be sent to every task.
MAX_TERMS_IN_MEMORY = 500_000


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def require_positive(**values: float) -> None:
    for name, value in values.items():
        require(value > 0, f"{name} must be positive, got {value}")


def require_valid_threshold(threshold: float) -> None:
    """Require a threshold in (0.5, 1]. At or below 0.5, a text could be classified as both urgent and normal."""
    require(
        0.5 < threshold <= 1,
        f"threshold must be above 0.5 and at most 1, got {threshold}",
    )


@dataclass(frozen=True)
class LabelingSettings:
    """Settings for teacher inference and for mapping its scores to triage levels."""

    threshold: float = 0.7
    max_length: int = 512
    batch_size: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        require_valid_threshold(self.threshold)
        require_positive(max_length=self.max_length, batch_size=self.batch_size)


@dataclass(frozen=True)
class SplitSettings:
    """Fractions of the texts assigned to the train, validation and test splits."""

    train: float = 0.7
    validation: float = 0.15
    test: float = 0.15
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(train=self.train, validation=self.validation, test=self.test)
        total = self.train + self.validation + self.test
        require(
            abs(total - 1) <= 1e-9, f"the three split sizes must sum to 1, got {total}"
        )


@dataclass(frozen=True)
class FeatureSettings:
    """Vocabulary selection settings. `min_df` is a document count and `max_df` is a fraction of documents."""

    ngram_range: tuple[int, int] = (1, 2)
    min_df: int = 2
    max_df: float = 0.95
    max_features: int = 5000
    sublinear_tf: bool = True

    def __post_init__(self) -> None:
        min_n, max_n = self.ngram_range
        require(
            1 <= min_n <= max_n,
            f"ngram_range must rise from 1 or more, got {self.ngram_range}",
        )
        require_positive(min_df=self.min_df, max_features=self.max_features)
        require(
            0 < self.max_df <= 1,
            f"max_df must be above 0 and at most 1, got {self.max_df}",
        )
        require(
            self.max_features <= MAX_TERMS_IN_MEMORY,
            f"max_features is at most {MAX_TERMS_IN_MEMORY}",
        )


@dataclass(frozen=True)
class LinearSettings:
    """Logistic regression hyperparameters.

    A larger `c` weakens the L2 penalty, and `balanced` gives each class equal weight. Training stops when the relative
    improvement in MLlib's L-BFGS objective falls below `tolerance`, regardless of table size.
    """

    c: float = 1.0
    balanced: bool = True
    max_iterations: int = 2000
    tolerance: float = 1e-5

    def __post_init__(self) -> None:
        require_positive(
            c=self.c, max_iterations=self.max_iterations, tolerance=self.tolerance
        )


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for the neural network challenger model.

    Training stops once more than `patience` consecutive epochs improve by less than `min_improvement`. The monitored
    metric is holdout accuracy, or training loss if `early_stopping` is disabled.

    Rows are partitioned into at least `min_shards` shards, with more added to cap each at about `max_shard_rows`.
    `batch_size` is the number of rows per update within a shard. Shard weights are averaged after each epoch, so an
    epoch has fewer sequential updates than on a single machine. The default `learning_rate` is therefore higher than
    Adam's usual 0.001.
    """

    hidden_units: tuple[int, ...] = (64,)
    l2_penalty: float = 0.0001
    learning_rate: float = 0.005
    batch_size: int = 200
    min_shards: int = 4
    max_shard_rows: int = 20_000
    max_passes: int = 200
    early_stopping: bool = True
    holdout_share: float = 0.15
    patience: int = 12
    min_improvement: float = 0.0001
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(
            hidden_units=min(self.hidden_units, default=0),
            learning_rate=self.learning_rate,
            batch_size=self.batch_size,
            min_shards=self.min_shards,
            max_shard_rows=self.max_shard_rows,
            max_passes=self.max_passes,
            patience=self.patience,
        )
        require(
            self.l2_penalty >= 0,
            f"l2_penalty must not be negative, got {self.l2_penalty}",
        )
        require(self.seed >= 0, f"seed must not be negative, got {self.seed}")
        require(
            0 < self.holdout_share < 1,
            f"holdout_share must lie inside 0 to 1, got {self.holdout_share}",
        )


@dataclass(frozen=True)
class GateSettings:
    """Minimum validation metrics that a candidate model must reach to be released."""

    enabled: bool = True
    min_macro_f1: float | None = 0.7
    min_urgent_recall: float | None = 0.7

    def __post_init__(self) -> None:
        for name in ("min_macro_f1", "min_urgent_recall"):
            minimum = getattr(self, name)
            require(
                minimum is not None or not self.enabled, f"an enabled gate needs {name}"
            )
            require(
                minimum is None or 0 <= minimum <= 1,
                f"{name} must lie between 0 and 1, got {minimum}",
            )


@dataclass(frozen=True)
class Settings:
    """All settings groups."""

    labeling: LabelingSettings = field(default_factory=LabelingSettings)
    split: SplitSettings = field(default_factory=SplitSettings)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    linear: LinearSettings = field(default_factory=LinearSettings)
    network: NetworkSettings = field(default_factory=NetworkSettings)
    gate: GateSettings = field(default_factory=GateSettings)

    @classmethod
    def from_toml(cls, document: str) -> Settings:
        """Parse one TOML table per group. Missing values keep their defaults and unknown names are rejected."""
        group_types = {group.name: group.default_factory for group in fields(cls)}
        groups = {}
        for name, values in tomllib.loads(document).items():
            require(
                name in group_types and isinstance(values, dict),
                f"unknown settings group: {name}",
            )
            unknown_keys = values.keys() - {
                setting.name for setting in fields(group_types[name])
            }
            require(
                not unknown_keys,
                f"unknown settings in [{name}]: {sorted(unknown_keys)}",
            )
            groups[name] = group_types[name](
                **{
                    key: tuple(value) if isinstance(value, list) else value
                    for key, value in values.items()
                }
            )
        return cls(**groups)
