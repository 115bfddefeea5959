"""Quality filtering with hierarchical empirical Bayes, combining a text classifier with a per-site prior.

A classifier assigns each document a likelihood ratio. Its predictions, corrected for its error rates, also serve as
votes: estimates of the fraction of good documents under each path of each host. Path means vary around their host mean
and host means around the corpus mean, with variance components estimated from the grouped votes of all documents
(Jewell's hierarchical credibility model). A document's prior is the leave-one-out posterior of its path. Sparse paths
therefore shrink towards their host and sparse hosts towards the corpus, and if sites do not differ they have no effect.

Edge cases: null text is treated as empty, and text without words is always rejected. A null host or path is treated
as a regular site. Every row is scored and contributes a vote regardless of its id; labelled ids are deduplicated for
training. If the labels do not contain both classes, no classifier is trained and every text with words is kept with
probability 1. The threshold is inclusive. There is no length limit, other columns pass through, and empty input
produces empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
    xxhash64,
)

from acuity.functions.sql import exprs, literal
from acuity.llm.arrays import matrix_from_binary, matrix_to_binary, sliced_udf
from acuity.llm.documents import select_key_and_text, resolve_quality_labels
from acuity.llm.storage import TableStore
from acuity.llm.text_classifier import (
    ShapeClassifier,
    fit_classifier,
    extract_shape_features,
)
from acuity.operators.frames import broadcast_if_small

MAX_TRAINING_ROWS = 50_000
MIN_PROBABILITY = 0.5

# Priors are clipped to [MIN_PRIOR, 1 - MIN_PRIOR] so that a document's own evidence can always outweigh its site.
MIN_PRIOR = 0.01

_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class SiteExpressions:
    """SQL expressions for a document's host and its section within that host."""

    host: str
    path: str

    @classmethod
    def from_url(cls, column: str = "url") -> SiteExpressions:
        """Build expressions for the URL's host (without `www.`) and the first directory of its path."""
        host = f"regexp_replace(lower(try_parse_url({column}, 'HOST')), '^www[.]', '')"
        return cls(
            host, f"regexp_extract(try_parse_url({column}, 'PATH'), '^/([^/]*)/')"
        )

    @property
    def column(self) -> Column:
        """The `site` join key, built from nested structs so that joins are null-safe on host and path."""
        return expr(
            f"struct(struct(string({self.host}) AS name) AS host, string({self.path}) AS path) AS site"
        )


@dataclass(frozen=True)
class SitePriors:
    """Fitted hierarchical model.

    `paths` holds each `site`'s vote count (`n`) and sum (`total`), plus the prior mean (`expected`) and variance
    (`doubt`) of its fraction of good documents before those votes are observed.
    """

    paths: DataFrame
    mean: float
    within_paths: float
    between_paths: float
    between_hosts: float


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    sites: SiteExpressions,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return `doc_id`, the classifier's `text_probability`, `site_prior`, the combined `probability` and the input `row`.

    The classifier is trained on at most `max_training_rows` labelled documents, sampled by a hash of their ids.
    """
    df = select_key_and_text(docs, sites.column, struct("*").alias("row"))
    df = df.withColumn("has_words", col("text").rlike(r"\S"))
    features = sliced_udf(
        lambda batch: matrix_to_binary(extract_shape_features(batch["text"])),
        "binary",
        text=col("text"),
    )
    with TableStore.temporary(docs.sparkSession, "quality-features") as store:
        features_df = store.put(
            "features", df.select("doc_id", "site", features.alias("features"))
        )
        classifier = _train_classifier(features_df, labels, max_training_rows, store)
        if classifier is None:
            fallback_exprs = [
                f"double(has_words) AS {name}"
                for name in ("text_probability", "site_prior", "probability")
            ]
            return df.selectExpr("doc_id", *fallback_exprs, "row")

        @arrow_udf("double")
        def predict_log_odds(features: pa.Array) -> pa.Array:
            return pa.array(
                classifier.log_odds(matrix_from_binary(features, np.float32))
            )

        priors = site_priors(
            features_df.select(
                "site",
                _debiased_vote(predict_log_odds("features"), classifier).alias("vote"),
            )
        )

    # Recomputing the features is cheaper than shuffling the texts to join them with the stored features.
    log_odds = sliced_udf(
        lambda batch: pa.array(
            classifier.log_odds(extract_shape_features(batch["text"]))
        ),
        "double",
        text=col("text"),
    )
    df = df.withColumn("log_odds", log_odds).join(
        broadcast_if_small(priors.paths), "site", "left"
    )
    other_votes = col("total") - _debiased_vote(col("log_odds"), classifier)
    prior_variance = col("doubt")
    posterior_mean = (
        priors.within_paths * col("expected") + prior_variance * other_votes
    ) / (priors.within_paths + prior_variance * (col("n") - 1))
    prior = least(greatest(posterior_mean, lit(MIN_PRIOR)), lit(1 - MIN_PRIOR))
    log_likelihood_ratio = col("log_odds") - math.log(
        classifier.base_rate / (1 - classifier.base_rate)
    )
    return df.select(
        "doc_id",
        _sigmoid(col("log_odds")).alias("text_probability"),
        prior.alias("site_prior"),
        (
            _sigmoid(log_likelihood_ratio + log(prior / (1 - prior)))
            * col("has_words").cast("int")
        ).alias("probability"),
        "row",
    )


def keep_good_documents(
    docs: DataFrame,
    labels: DataFrame,
    sites: SiteExpressions,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Filter out documents whose probability of being good is below `min_probability`, preserving the schema."""
    return (
        score_documents(docs, labels, sites)
        .where(col("probability") >= min_probability)
        .select("row.*")
    )


def site_priors(votes: DataFrame) -> SitePriors:
    """Fit the hierarchical model to rows of `site` and `vote`, estimating variance components by the method of moments."""
    store = TableStore.lasting(votes.sparkSession, "site-priors")
    paths_df, corpus_stats = store.put_measured(
        "votes",
        votes.groupBy("site").agg(
            *exprs(
                "double(count(*)) AS n", "sum(vote) AS total", "var_pop(vote) AS spread"
            )
        ),
        mean="nvl(sum(total) / sum(n), 0.5D)",
        within=f"greatest(try_divide(sum(n * spread), sum(n - 1)), {literal(_MIN_VARIANCE)})",
    )
    mean = literal(corpus_stats["mean"])
    within = literal(corpus_stats["within"])
    paths_df = paths_df.withColumn("host", col("site.host"))

    excess = f"sum(total * total / n) - pow(sum(total), 2) / sum(n) - (count(*) - 1) * {within} AS excess"
    by_host_df = paths_df.groupBy("host").agg(
        *exprs(excess, "sum(n) - sum(n * n) / sum(n) AS leverage")
    )
    (between_paths,) = by_host_df.selectExpr(
        "greatest(try_divide(sum(excess), sum(leverage)), 0D)"
    ).first()

    precision = f"1 / ({literal(between_paths)} + {within} / n)"
    paths_df = paths_df.selectExpr(
        "*", f"{precision} AS weight", "weight * total / n AS pull"
    )
    hosts_df, host_stats = store.put_measured(
        "hosts",
        paths_df.groupBy("host").agg(
            *exprs("sum(weight) AS host_weight", "sum(pull) AS host_pull")
        ),
        n="count(*)",
        excess="sum(pow(host_pull, 2) / host_weight) - pow(sum(host_pull), 2) / sum(host_weight) - (count(*) - 1)",
        leverage="sum(host_weight) - sum(pow(host_weight, 2)) / sum(host_weight)",
    )
    between_hosts = (
        max(host_stats["excess"] / host_stats["leverage"], 0.0)
        if host_stats["n"] > 1
        else 0.0
    )

    # Estimate each path's prior from the corpus and the host's other paths, excluding the path's own documents.
    priors_df = paths_df.join(hosts_df, "host").selectExpr(
        "site",
        "n",
        "total",
        f"1 + {literal(between_hosts)} * (host_weight - weight) AS certainty",
        f"({mean} + {literal(between_hosts)} * (host_pull - pull)) / certainty AS expected",
        f"{literal(between_paths)} + {literal(between_hosts)} / certainty AS doubt",
    )
    stored_df = store.put("paths", priors_df.drop("certainty").hint("rebalance"))
    return SitePriors(
        stored_df,
        corpus_stats["mean"],
        corpus_stats["within"],
        between_paths,
        between_hosts,
    )


def _train_classifier(
    features_df: DataFrame, labels: DataFrame, max_rows: int, store: TableStore
) -> ShapeClassifier | None:
    labelled_df = features_df.join(resolve_quality_labels(labels), "doc_id")
    examples_df = labelled_df.groupBy("doc_id", "good").agg(
        F.min("features").alias("features")
    )
    examples_df, metrics = store.put_measured("examples", examples_df, n="count(*)")
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = examples_df.where(sample_key * metrics["n"] <= 2 * max_rows + 100)
    sample = candidates_df.orderBy(sample_key, "doc_id").limit(max_rows).toArrow()
    is_good = sample["good"].to_numpy()
    if is_good.all() or not is_good.any():
        return None
    return fit_classifier(
        matrix_from_binary(sample["features"].combine_chunks(), np.float32), is_good
    )


def _debiased_vote(log_odds: Column, classifier: ShapeClassifier) -> Column:
    """Rescale the predicted probability so that it averages 1 on good documents and 0 on bad ones."""
    return (_sigmoid(log_odds) - classifier.on_bad) / max(
        classifier.on_good - classifier.on_bad, _MIN_VARIANCE
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
