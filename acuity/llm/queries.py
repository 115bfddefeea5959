"""Predefined queries, each applying one operator to a full table in a directory of `NAME.parquet` tables.

Each `*_SQL` constant is the equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acuity.llm import (
    html_extraction,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    passage_dedup,
    quality_rules,
    sentence_pieces,
    site_quality,
)
from acuity.llm.near_links import JaccardSimilarity
from acuity.llm.tokens import vocabulary_path
from acuity.sources.tables import read_with_inferred_schema

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# The documents have no URL, so `source` is used as the host and `lang` as the path.
DOCUMENT_SITES = site_quality.SiteExpressions(host="source", path="lang")


def _read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, tables_dir, "documents").select(
        "doc_id", "text"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicates at 85% Jaccard similarity of three-word shingles, and flag the document kept per group."""
    groups = near_dedup.find_near_duplicate_groups(
        _read_texts(spark, tables_dir), JaccardSimilarity(shingle_words=3, percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                    'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
    links AS (
        SELECT one, other FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
        WHERE 100 * n >= 85 * (a.size + b.size - n)),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def sentence_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, verified against the native library and by round-trip decoding."""
    return sentence_pieces.encode_documents(
        _read_texts(spark, tables_dir), vocabulary_path(PIECE_MODEL_FILE), verify=True
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = html_extraction.extract_main_text(
        read_with_inferred_schema(spark, tables_dir, "pages")
    )
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding the embedding itself."""
    vectors = read_with_inferred_schema(spark, tables_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text, site and combined quality probabilities, and whether it is kept."""
    docs = read_with_inferred_schema(spark, tables_dir, "documents")
    labels = read_with_inferred_schema(spark, tables_dir, "labels")
    scores = site_quality.score_documents(docs, labels, DOCUMENT_SITES)
    return scores.selectExpr(
        "* EXCEPT (row)", f"probability >= {site_quality.MIN_PROBABILITY} AS kept"
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum in place of its ids."""
    pieces = packing.split_into_pieces(
        _read_texts(spark, tables_dir), vocabulary_path(BYTE_BPE_FILE)
    )
    return packing.assign_pieces_to_sequences(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report the removed spans."""
    return passage_dedup.remove_duplicate_passages(_read_texts(spark, tables_dir))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules calibrated for its language."""
    docs = read_with_inferred_schema(spark, tables_dir, "documents")
    labels = read_with_inferred_schema(spark, tables_dir, "labels")
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality_rules.evaluate_quality_rules(docs, labels, stratum="lang")
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules"
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that occur in an earlier document, and return the line counts and a SHA-256 of the remaining text."""
    docs = _read_texts(spark, tables_dir)
    cleaned = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


DEDUPLICATED_LINES_SQL = r"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
    lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines),
    judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id
"""
