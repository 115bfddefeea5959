"""The neural challenger model, trained by iterative parameter mixing (McDonald, Hall and Mann, 2010).

Rows are randomly partitioned into shards that stay cached on the executors. In each epoch, every shard starts from
the shared weights and runs mini-batch Adam over its own rows, and the results are averaged. An epoch is one ordinary
Spark job, so losing an executor only requires retrying its shards.

MLlib's multilayer perceptron is not used because it densifies sparse features and has no ReLU activation,
regularization or early stopping.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from acuity.functions.sql import exprs, level_index, literal
from acuity.functions.terms import Vocabulary
from acuity.functions.text import fingerprint
from acuity.functions.vectors import unpack_vectors
from acuity.levels import LEVELS
from acuity.models.classifier import TextClassifier
from acuity.models.descent import LocalTrainer, init_weights, unflatten_layers
from acuity.operators.features import FEATURES, feature_vectors, pack_features
from acuity.operators.frames import cached, get_parallelism
from acuity.operators.sampling import draw, shuffle
from acuity.operators.splitting import LevelCounts, compute_holdout_counts
from acuity.settings import NetworkSettings, require

# Every task gets a copy of the network, whose size depends only on the settings and not on the row count.
MAX_WEIGHTS = 50_000_000

# Shard results are summed by tree aggregation, so that no merge step reads more than this many bytes.
MAX_MERGE_BYTES = 64 * 1024**2

# Regularization drives unused weights towards zero, and arithmetic near underflow is slow. Smaller weights are zeroed.
MIN_WEIGHT = 1e-10

# In a table without ids, duplicates of a text are numbered in blocks of this size, each in a separate task.
COPIES_PER_BLOCK = 1000

# Schema of a shard's result. Every column except `shard` is a sum over rows, including `weights`.
SHARD_SUMS = pa.schema(
    [
        ("shard", pa.int64()),
        ("log_loss", pa.float64()),
        ("n_right", pa.int64()),
        ("weights", pa.binary()),
    ]
)


class EpochMetrics(NamedTuple):
    """The mean training log loss during an epoch, and the holdout accuracy after it."""

    loss: float
    holdout_accuracy: float | None


@dataclass(frozen=True)
class NetworkFitResult:
    """The result of training. `model` has the weights from epoch `best_pass` (1-based)."""

    model: TextClassifier
    passes: list[EpochMetrics]
    best_pass: int
    n_fit: int
    n_holdout: int
    n_shards: int


def fit_network(
    train: DataFrame,
    counts: LevelCounts,
    vocabulary: Vocabulary,
    settings: NetworkSettings,
    has_features: bool = False,
) -> NetworkFitResult:
    """Train until the stopping criterion in `settings` is met, and keep the weights from the best epoch.

    `train` contains raw texts or, if `has_features` is set, the output of `with_unique_key` then `feature_vectors`.
    """
    fit_counts = (
        compute_holdout_counts(counts, Fraction(str(settings.holdout_share)))[0]
        if settings.early_stopping
        else counts
    )
    n_rows = sum(counts.values())
    n_fit = sum(fit_counts.values())
    n_holdout = n_rows - n_fit
    sizes = (len(vocabulary), *settings.hidden_units, len(LEVELS))
    n_weights = sum(map(math.prod, pairwise(sizes)))
    require(
        n_weights <= MAX_WEIGHTS,
        f"a network of {n_weights} weights is too large; lower max_features or the units",
    )
    n_shards = max(settings.min_shards, math.ceil(n_rows / settings.max_shard_rows))

    with cached(
        _build_shards(
            train, fit_counts, vocabulary, n_shards, settings.seed, has_features
        )
    ) as shards:

        def run_epoch(
            weights: np.ndarray, number: int | None
        ) -> tuple[np.ndarray, float, int]:
            sums = _run_pass(shards, n_shards, weights, sizes, settings, number)
            mean = np.frombuffer(sums["weights"], np.float32) / n_fit
            return (
                np.where(abs(mean) < MIN_WEIGHT, 0, mean),
                sums["log_loss"] / n_fit,
                sums["n_right"],
            )

        def should_continue(scores: list[float]) -> bool:
            return (
                len(scores) < settings.max_passes
                and count_stalled_epochs(scores, settings) <= settings.patience
            )

        history, scores = [], []
        weights, next_result = init_weights(sizes, settings.seed), None
        while should_continue(scores):
            weights, loss, _ = next_result or run_epoch(weights, len(history) + 1)
            # The job that evaluates this epoch also trains the next one, if it is needed regardless of the score.
            needs_next_epoch = should_continue([*scores, -math.inf])
            eval_result = run_epoch(
                weights, len(history) + 2 if needs_next_epoch else None
            )
            next_result = eval_result if needs_next_epoch else None
            history.append(
                EpochMetrics(loss, eval_result[-1] / n_holdout if n_holdout else None)
            )
            score = history[-1].holdout_accuracy if n_holdout else -loss
            if not scores or score > max(scores):
                best_weights, best_epoch = weights, len(history)
            scores.append(score)

    model = TextClassifier(vocabulary, unflatten_layers(best_weights, sizes))
    return NetworkFitResult(model, history, best_epoch, n_fit, n_holdout, n_shards)


def count_stalled_epochs(scores: Sequence[float], settings: NetworkSettings) -> int:
    """Count the most recent consecutive epochs that failed to beat the previous best score by `min_improvement`."""
    n_stalled, best_score = 0, -math.inf
    for score in scores:
        n_stalled = (
            0 if score >= best_score + settings.min_improvement else n_stalled + 1
        )
        best_score = max(best_score, score)
    return n_stalled


def _build_shards(
    train: DataFrame,
    fit_counts: LevelCounts,
    vocabulary: Vocabulary,
    n_shards: int,
    seed: int,
    has_features: bool = False,
) -> DataFrame:
    """Build one partition per shard, with contents and order that depend only on the rows and the seed.

    Only the keys are ranked to find each level's holdout threshold, so the texts are shuffled just once.
    Features are packed because they are transferred to Python again in every epoch.
    """
    keyed_df = train if has_features else with_unique_key(train)
    ranked_df = shuffle(
        keyed_df.select("key", "triage_level"), "key", seed, ["triage_level"]
    )
    is_first_holdout = " OR ".join(
        f"triage_level = {literal(level)} AND row_no = {n}"
        for level, n in fit_counts.items()
    )
    thresholds = (
        ranked_df.where(is_first_holdout)
        .selectExpr("triage_level", draw("key", seed))
        .collect()
    )
    holdout_conditions = (
        f"triage_level = {literal(level)} AND {draw('key', seed)} >= {threshold}L"
        for level, threshold in thresholds
    )
    examples_df = (
        keyed_df.selectExpr(
            f"xxhash64({draw('key', seed)}) AS luck",
            f"int(pmod(luck, {n_shards})) AS shard",
            f"{' OR '.join(holdout_conditions) or 'false'} AS held_out",
            f"{level_index('triage_level')} AS label",
            FEATURES if has_features else "medical_abstract",
        )
        .repartitionById(n_shards, col("shard"))
        .sortWithinPartitions("luck")
        .drop("luck")
    )
    if has_features:
        return pack_features(examples_df, len(vocabulary))
    return feature_vectors(examples_df, vocabulary, packed=True)


def with_unique_key(train: DataFrame) -> DataFrame:
    """Return each row's text and level with a unique `key`.

    The key is `row_id`, or `row_no` for a stored split. If neither exists, it is a composite of the text's fingerprint,
    the level and a sequence number that distinguishes duplicates.
    """
    for column in ("row_id", "row_no"):
        if column in train.columns:
            return train.selectExpr(
                f"{column} AS key", "medical_abstract", "triage_level"
            )
    return (
        train.groupBy(fingerprint("medical_abstract").alias("text_key"), "triage_level")
        .agg(*exprs("any_value(medical_abstract) AS medical_abstract", "count(*) AS n"))
        .selectExpr("*", f"explode(sequence(1L, n, {COPIES_PER_BLOCK})) AS block")
        .repartition(get_parallelism(train.sparkSession), "text_key", "block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {COPIES_PER_BLOCK - 1}, n))) AS copy",
        )
        .selectExpr(
            "struct(text_key, triage_level, copy) AS key",
            "medical_abstract",
            "triage_level",
        )
    )


def _run_pass(
    shards: DataFrame,
    n_shards: int,
    weights: np.ndarray,
    sizes: Sequence[int],
    settings: NetworkSettings,
    number: int | None,
) -> dict:
    """Evaluate `weights` on the holdout rows, train epoch `number` if given, and return the total `SHARD_SUMS`."""
    weights_bc = shards.sparkSession.sparkContext.broadcast(weights)

    def take_examples(batch: pa.RecordBatch, indices: pa.Array) -> pa.RecordBatch:
        features = unpack_vectors(batch[FEATURES].take(indices), sizes[0])
        return pa.record_batch(
            {FEATURES: features, "label": batch["label"].take(indices)}
        )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evaluator = LocalTrainer(weights_bc.value, sizes, settings)
        trainer = LocalTrainer(weights_bc.value, sizes, settings)
        shard_id = 0
        n_fit = 0
        log_loss = 0.0
        n_correct = 0
        for i, batch in enumerate(batches):
            shard_id = batch["shard"][0].as_py()
            n_correct += evaluator.count_right(
                take_examples(batch, pc.indices_nonzero(batch["held_out"]))
            )
            if number is None:
                continue
            fit_indices = pc.indices_nonzero(pc.invert(batch["held_out"]))
            order = np.random.default_rng(
                [settings.seed, number, shard_id, i]
            ).permutation(len(fit_indices))
            log_loss += trainer.learn(take_examples(batch, fit_indices.take(order)))
            n_fit += len(fit_indices)
        sums = [shard_id, log_loss, n_correct, (trainer.weights * n_fit).tobytes()]
        yield pa.record_batch([[value] for value in sums], schema=SHARD_SUMS)

    def merge_results(results: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_sum_shards(results)], SHARD_SUMS)

    schema = from_arrow_schema(SHARD_SUMS)
    results_df = shards.mapInArrow(train_shard, schema)
    fan_in = shards_per_group = _compute_fan_in(n_shards, weights.nbytes)
    while shards_per_group < n_shards:
        results_df = results_df.groupBy(
            expr(f"shard div {shards_per_group}")
        ).applyInArrow(merge_results, schema)
        shards_per_group *= fan_in
    try:
        return _sum_shards(results_df.toArrow())
    finally:
        weights_bc.destroy()


def _compute_fan_in(n_shards: int, n_bytes: int) -> int:
    """Return the smallest fan-in that gives the minimum tree depth, because an epoch waits for its widest merge."""
    max_fan_in, depth = max(2, MAX_MERGE_BYTES // n_bytes), 1
    while max_fan_in**depth < n_shards:
        depth += 1
    return next(
        fan_in for fan_in in range(2, max_fan_in + 1) if fan_in**depth >= n_shards
    )


def _sum_shards(results: pa.Table) -> dict:
    """Sum the results in shard order, so that floating-point rounding is deterministic."""
    columns = results.sort_by("shard").to_pydict()
    return {
        "shard": columns["shard"][0],
        "log_loss": sum(columns["log_loss"]),
        "n_right": sum(columns["n_right"]),
        "weights": sum(
            np.frombuffer(weights, np.float32) for weights in columns["weights"]
        ).tobytes(),
    }
