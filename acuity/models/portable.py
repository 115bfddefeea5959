"""Linear models stored as plain tables, so that any SQL engine can score with them.

A model table has one row per term, with its `idf` and one weight per level. The row with the empty term holds the
intercepts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, pmod, posexplode_outer, struct
from pyspark.sql.pandas.types import to_arrow_schema

from acuity.errors import DataError
from acuity.functions.sql import array, exprs, literal
from acuity.functions.terms import Analyzer, Vocabulary
from acuity.functions.text import fingerprint, ngrams, tokenize
from acuity.levels import LEVELS, PROBABILITY_COLUMNS, LEVEL_SUFFIXES, WEIGHT_COLUMNS
from acuity.models.classifier import (
    PREDICTION_COLUMNS,
    Classifier,
    Layer,
    TextClassifier,
)
from acuity.operators.frames import get_parallelism
from acuity.settings import MAX_TERMS_IN_MEMORY

# Number of salt buckets used to spread a skewed join key (a hot term or text).
N_SALTS = 32

# A streaming micro-batch is aggregated in this many shards per task, so that each shard fits in memory.
SHARDS_PER_TASK = 256


def to_table(spark: SparkSession, model: TextClassifier) -> DataFrame:
    """Export a linear model as rows tagged with its version. Stop words and the n-gram range are not included."""
    if len(model.layers) != 1 or not model.vocabulary.sublinear_tf:
        raise DataError(
            "only a linear model on sublinear term frequencies has a portable form"
        )
    (layer,) = model.layers
    weights = np.vstack([layer.bias, layer.weights])
    columns = {
        "model_version": [model.version] * len(weights),
        "term": pa.concat_arrays([pa.array([""]), model.vocabulary.terms]),
        "idf": np.append(1.0, model.vocabulary.idf),
        **dict(zip(WEIGHT_COLUMNS, weights.T)),
    }
    return spark.createDataFrame(pa.table(columns))


def from_table(
    model_terms_df: DataFrame,
    version: str,
    analyzer: Analyzer,
    max_terms: int = MAX_TERMS_IN_MEMORY,
) -> Classifier:
    """Load one model version: in memory if it has at most `max_terms` terms, otherwise as a `JoinedClassifier`."""
    # CSV does not distinguish an empty term from a null one.
    columns = "nvl(term, '') AS term", "idf", *WEIGHT_COLUMNS
    model_df = model_terms_df.where(f"model_version = {literal(version)}").selectExpr(
        *columns
    )
    rows = model_df.limit(max_terms + 2).toArrow()
    fits_in_memory = len(rows) <= max_terms + 1
    rows = (
        rows if fits_in_memory else model_df.where("term = ''").limit(1).toArrow()
    ).sort_by("term")
    if rows["term"][:1].to_pylist() != [""]:
        raise DataError(f"there is no model with the version {version!r}")
    weights = np.column_stack([rows[column] for column in WEIGHT_COLUMNS])
    if not fits_in_memory:
        return JoinedClassifier(model_df, tuple(weights[0]), analyzer, version)
    vocabulary = Vocabulary(
        analyzer,
        pa.array(rows["term"][1:].to_pylist(), pa.string()),
        rows["idf"].to_numpy()[1:],
    )
    return TextClassifier(vocabulary, (Layer(weights[1:], weights[0]),), version)


@dataclass(frozen=True, eq=False)
class JoinedClassifier:
    """Scores texts by joining their terms to a model table of any size. Batch scoring uses only SQL."""

    table: DataFrame
    intercepts: tuple[float, ...]
    analyzer: Analyzer
    version: str

    def predict(self, df: DataFrame, text_col: str = "medical_abstract") -> DataFrame:
        logits = array(
            f"{literal(b)} + coalesce({w}, 0)"
            for w, b in zip(WEIGHT_COLUMNS, self.intercepts)
        )
        total_odds = "aggregate(odds, 0D, (total, x) -> total + x)"
        probabilities = (
            f"odds[{i}] / {total_odds} AS {column}"
            for i, column in enumerate(PROBABILITY_COLUMNS)
        )
        when_clauses = " ".join(
            f"WHEN prob_{LEVEL_SUFFIXES[level]} THEN '{level}'"
            for level in sorted(LEVELS)
        )
        predicted_level = f"CASE greatest({', '.join(PROBABILITY_COLUMNS)}) {when_clauses} END AS predicted_level"
        return (
            (self._with_sums_in_stream if df.isStreaming else self._with_sums)(
                df, text_col
            )
            .selectExpr("*", f"if({text_col} IS NULL, NULL, {logits}) AS logits")
            .selectExpr(
                "*",
                "transform(logits, logit -> exp(logit - array_max(logits))) AS odds",
            )
            .selectExpr("*", *probabilities, predicted_level)
            .select(*df.columns, *PREDICTION_COLUMNS)
        )

    def _salted_table(self) -> DataFrame:
        return self.table.selectExpr(
            "*", f"explode(sequence(0L, {N_SALTS - 1})) AS salt"
        )

    def _with_sums(self, df: DataFrame, text_col: str) -> DataFrame:
        salt = expr(f"pmod(xxhash64(*), {N_SALTS}) AS salt")
        keyed_df = df.withColumn(
            "text_key", struct(fingerprint(text_col).alias("digest"), salt)
        )
        return keyed_df.join(
            self._weighted_sums(
                keyed_df.select("text_key", text_col).distinct(), text_col
            ),
            "text_key",
            "left",
        )

    def _with_sums_in_stream(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the weighted sums to a streaming DataFrame.

        Streaming SQL aggregations are stateful, so each input row is instead attached to its first term and the sums
        are computed within tasks.
        """
        row_hash = expr("sha2(to_json(struct(*)), 256) AS ticket")
        terms_df = (
            df.select(
                struct("*").alias("row"),
                row_hash,
                tokenize(text_col, self.analyzer.stop_words).alias("words"),
            )
            .select(
                "*",
                posexplode_outer(ngrams("words", self.analyzer.ngram_range)).alias(
                    "place", "term"
                ),
            )
            .selectExpr(
                "ticket",
                "place",
                "term",
                "if(place > 0, NULL, row) AS row",
                "xxhash64(ticket) AS luck",
            )
            .withColumn("salt", pmod("luck", N_SALTS))
            .join(self._salted_table(), ["term", "salt"], "left")
            .where("row IS NOT NULL OR idf IS NOT NULL")
        )
        shards = terms_df.groupBy(
            pmod("luck", SHARDS_PER_TASK * get_parallelism(df.sparkSession))
        )
        schema = terms_df.select("row", *WEIGHT_COLUMNS).schema
        sums_df = shards.applyInArrow(
            lambda shard: _sum_term_contributions(shard).cast(to_arrow_schema(schema)),
            schema,
        )
        return sums_df.select("row.*", *WEIGHT_COLUMNS)

    def _weighted_sums(self, texts_df: DataFrame, text_col: str) -> DataFrame:
        """Return the dot product of L2-normalized features and each level's weights, per text with a known term."""
        sums = (
            f"sum(value * {column}) / sqrt(sum(value * value)) AS {column}"
            for column in WEIGHT_COLUMNS
        )
        return (
            texts_df.select(
                "text_key", tokenize(text_col, self.analyzer.stop_words).alias("words")
            )
            .select(
                "text_key",
                explode(ngrams("words", self.analyzer.ngram_range)).alias("term"),
            )
            .groupBy("text_key", "term")
            .count()
            .selectExpr("*", f"pmod(xxhash64(text_key), {N_SALTS}) AS salt")
            .join(self._salted_table(), ["term", "salt"])
            .selectExpr("*", "(1 + ln(count)) * idf AS value")
            .groupBy("text_key")
            .agg(*exprs(*sums))
        )


def _sum_term_contributions(shard: pa.Table) -> pa.Table:
    """Return each input row with its weighted sums.

    Duplicate rows share a row hash (`ticket`), so term frequency is the count of distinct positions (`place`).
    """
    rows = shard.filter(shard["row"].is_valid())
    row_hashes = rows["ticket"].combine_chunks().dictionary_encode()
    matched = shard.filter(shard["idf"].is_valid()).drop_columns("row")
    terms = matched.group_by(["ticket", "term", "idf", *WEIGHT_COLUMNS]).aggregate(
        [("place", "count_distinct")]
    )
    terms = terms.sort_by("term")
    hash_index = pc.index_in(terms["ticket"], row_hashes.dictionary).to_numpy()
    tfidf = (1 + np.log(terms["place_count_distinct"].to_numpy())) * terms[
        "idf"
    ].to_numpy()
    tfidf /= np.sqrt(np.bincount(hash_index, tfidf * tfidf))[hash_index]
    sums = {
        name: np.bincount(hash_index, tfidf * terms[name].to_numpy(), len(rows))
        for name in WEIGHT_COLUMNS
    }
    return pa.table(
        {"row": rows["row"]}
        | {
            name: totals.astype(float)[row_hashes.indices]
            for name, totals in sums.items()
        }
    )
