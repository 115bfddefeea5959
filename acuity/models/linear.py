"""The production model: multinomial logistic regression with an L2 penalty, fitted by MLlib."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from acuity.functions.sql import level_index
from acuity.functions.terms import Vocabulary
from acuity.models.classifier import Layer, TextClassifier
from acuity.operators.datasets import REQUIRED_COLUMNS, balanced_class_weight
from acuity.operators.features import FEATURES, feature_vectors, repartition_evenly
from acuity.operators.splitting import LevelCounts
from acuity.settings import LinearSettings


class LinearFit(NamedTuple):
    """A fitted linear layer. `objective` is the final regularised loss, divided by the row count."""

    layer: Layer
    objective: float

    def with_vocabulary(self, vocabulary: Vocabulary) -> TextClassifier:
        return TextClassifier(vocabulary, (self.layer,))


def fit_linear(
    train_df: DataFrame,
    level_counts: LevelCounts,
    vocabulary: Vocabulary,
    settings: LinearSettings,
) -> TextClassifier:
    """Fit a classifier on texts. Features are computed in the input partitions, then repartitioned by byte size."""
    features_df = feature_vectors(train_df.select(*REQUIRED_COLUMNS), vocabulary)
    n_rows = sum(level_counts.values())
    repartitioned_df = repartition_evenly(
        features_df, n_rows, vocabulary.n_cells(n_rows)
    )
    return fit_features(repartitioned_df, level_counts, settings).with_vocabulary(
        vocabulary
    )


def fit_features(
    features_df: DataFrame, level_counts: LevelCounts, settings: LinearSettings
) -> LinearFit:
    """Minimise the weighted sum of log losses plus the L2 penalty, sum(coefficients ** 2) / (2 * `c`).

    `features_df` must have `features` and `triage_level` columns, and MLlib caches it with its existing partitioning.
    MLlib averages the loss over the total weight, which equals the row count here, so the equivalent `regParam` is
    1 / (c * rows). Standardisation is disabled because it would penalise each term differently.
    """
    label = expr(f"double({level_index('triage_level')}) AS label")
    weight = balanced_class_weight(level_counts) if settings.balanced else lit(1.0)
    model = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        standardization=False,
        regParam=1 / (settings.c * sum(level_counts.values())),
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    ).fit(features_df.select(FEATURES, label, weight.alias("weight")))
    layer = Layer(model.coefficientMatrix.toArray().T, model.interceptVector.toArray())
    return LinearFit(layer, model.summary.objectiveHistory[-1])
