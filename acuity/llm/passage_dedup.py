"""Deduplicate long passages across documents using sparse suffix arrays.

Only suffixes at minimiser positions (about one in sixteen) are indexed, and initially only their keys are shuffled.
Suffixes whose key occurs in at least two documents are joined with their surrounding words, sorted, compared with their
neighbours, and extended left and right (see `suffixes`). Hot keys are salted across several shards, whose first
occurrences are reconciled afterwards. The result matches a full suffix array: a word is a duplicate if and only if it
lies in a run of `min_words` words that also occurs in another document. Words are compared by 64-bit hash, ignoring
the whitespace between them.

Edge cases: null text is treated as empty. Rows with a null id are left unchanged and cause no removals elsewhere. Rows
that share an id count as one document, and each row is returned. Passages repeated only within one document are kept.
There is no length limit, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from acuity.functions.sql import exprs
from acuity.llm.arrays import Batches, sliced_udf, slice_batches, whole_groups
from acuity.llm.documents import DOC_KEY_COLUMNS, select_key_and_text, join_doc_results
from acuity.llm.storage import TableStore
from acuity.llm.suffixes import SparseSuffixIndex

MIN_WORDS = 50
SHARD_SIZE = 1000

_ANCHOR_SCHEMA = (
    "doc_id long, variant int, key long, position int, least_left int, most_left int"
)
_MATCH_SCHEMA = "doc_id long, variant int, first_window long, n_windows long, repeated boolean, later boolean, fingerprint long"
_REMOVAL_SCHEMA = "n_repeated_words long, n_removed_words long, removed_spans array<struct<start: long, end: long>>, text string"


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Remove each duplicate passage from all documents except the one with the smallest `doc_id`.

    Returns, per input row: `doc_id`, `n_repeated_words` (also found in any other document), `n_removed_words` (also
    found in an earlier one), `removed_spans` in code points, and the cleaned `text`. `shard_size` does not affect the
    result.
    """
    if min_words < 2 or shard_size < 1:
        raise ValueError("min_words must be at least 2, and shard_size positive")
    suffix_index = SparseSuffixIndex(min_words)
    texts = select_key_and_text(docs)
    anchors, has_duplicate_rows = _find_shared_anchors(texts, suffix_index, shard_size)

    # Both joins keep every text and select the same columns, so Spark shuffles the texts once and reuses the exchange.
    contexts = _extract_anchor_contexts(join_doc_results(texts, anchors), suffix_index)
    if has_duplicate_rows:
        # Otherwise every copy of a duplicated row would send its suffixes to the same shards.
        contexts = contexts.distinct()
    with_matches = join_doc_results(
        texts, _find_duplicate_windows(contexts, suffix_index)
    )

    def remove_passages(batch: pa.RecordBatch) -> pa.Array:
        return suffix_index.cut(batch).to_struct_array()

    removal_col = sliced_udf(
        remove_passages,
        _REMOVAL_SCHEMA,
        text=expr("if(matches IS NULL, NULL, text)"),
        matches=col("matches"),
    )
    return with_matches.withColumn("cut", removal_col).selectExpr(
        "doc_id", "cut.* EXCEPT (text)", "if(matches IS NULL, text, cut.text) AS text"
    )


def _find_shared_anchors(
    texts: DataFrame, suffix_index: SparseSuffixIndex, shard_size: int
) -> tuple[DataFrame, bool]:
    """Return each document's `anchors` whose key occurs in another document, and whether any such row is duplicated."""
    store = TableStore.lasting(texts.sparkSession, "passage-dedup")
    with TableStore.temporary(texts.sparkSession, "anchors") as temp_store:
        extracted = texts.where("doc_id IS NOT NULL").mapInArrow(
            lambda batches: map(suffix_index.anchors, slice_batches(batches)),
            _ANCHOR_SCHEMA,
        )
        anchors = temp_store.put("anchors", extracted)
        key_aggs = exprs(
            "min(doc_id) < max(doc_id) AS is_shared",
            f"ceil(count(*) / {shard_size}) AS n_shards",
        )
        shared_keys = temp_store.put(
            "keys", anchors.groupBy("key").agg(*key_aggs).where("is_shared")
        )
        anchors_agg = expr(
            "collect_set(struct(key, position, least_left, most_left, n_shards)) AS anchors"
        )
        by_document = (
            anchors.join(shared_keys, "key")
            .groupBy(DOC_KEY_COLUMNS)
            .agg(anchors_agg, expr("count(*) AS n_found"))
        )
        shared_anchors, metrics = store.put_measured(
            "shared_anchors", by_document, repeats="bool_or(n_found > size(anchors))"
        )
        return shared_anchors.drop("n_found"), bool(metrics["repeats"])


def _extract_anchor_contexts(
    with_anchors: DataFrame, suffix_index: SparseSuffixIndex
) -> DataFrame:
    """Return one row per anchor, with the words `before` and `after` it."""

    def extract_contexts(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield from suffix_index.with_context(batch)

    projected = with_anchors.selectExpr(
        *DOC_KEY_COLUMNS, "if(anchors IS NULL, NULL, text) AS text", "anchors"
    )
    return projected.mapInArrow(
        extract_contexts,
        f"{_ANCHOR_SCHEMA}, n_shards long, before binary, after binary",
    )


def _find_duplicate_windows(
    contexts: DataFrame, suffix_index: SparseSuffixIndex
) -> DataFrame:
    """Return each document's `matches`: the runs of word windows that also occur in another document."""

    def find_matches(batches: Batches) -> Batches:
        for rows, group_offsets in whole_groups(batches, ["key", "shard"]):
            yield suffix_index.matches(rows, group_offsets)

    # A fingerprint has one row per shard. Rows without one are already resolved, so they are partitioned by document.
    fingerprint_window = (
        "OVER (PARTITION BY fingerprint, if(fingerprint IS NULL, doc_id, 0))"
    )
    return (
        contexts.withColumn("shard", expr("pmod(xxhash64(doc_id, position), n_shards)"))
        .repartition("key", "shard")
        .sortWithinPartitions("key", "shard", "doc_id")
        .mapInArrow(find_matches, _MATCH_SCHEMA)
        .selectExpr(
            "*",
            f"min(doc_id) {fingerprint_window} AS first_holder",
            f"max(doc_id) {fingerprint_window} AS last_holder",
        )
        .where("repeated OR first_holder < last_holder")
        .groupBy(DOC_KEY_COLUMNS)
        .agg(
            expr(
                "collect_set(struct(first_window, n_windows, later OR doc_id > first_holder AS later)) AS matches"
            )
        )
    )
