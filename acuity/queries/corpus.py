"""Ingestion and profiling queries for the raw corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acuity.operators import features, lengths, profiling
from acuity.operators.frames import broadcast_if_small
from acuity.plans.ingest import export_corpus, ingest_corpus
from acuity.queries import sql_parts as sql
from acuity.queries.common import read_raw_corpus, stop_words
from acuity.sources.scratch import create_scratch_dir
from acuity.sources.tables import read_with_inferred_schema, read_table

_LENGTHS = r"""(
    SELECT *, length(coalesce(medical_abstract, ''))::INT AS n_chars,
           len(regexp_extract_all(coalesce(medical_abstract, ''), '[\pL\pN_]+'))::INT AS n_words
    FROM raw_abstracts)"""

# DuckDB's word boundary is ASCII-only, so replace non-ASCII letters and numbers with underscores first.
_CONTENT_WORDS = r"""regexp_extract_all(
    regexp_replace(lower(medical_abstract), '[^\x00-\x7f\PL]|[^\x00-\x7f\PN]', '_', 'g'), '\b[a-z][a-z-]{2,}\b')"""

_TOP_PHRASES = f"""(
    SELECT n_words, (row_number() OVER (PARTITION BY n_words ORDER BY count(*) DESC, term))::INT AS place, term,
           count(*) AS n_occurrences, count(DISTINCT row_id) AS n_rows
    FROM {sql.term_occurrences("(FROM raw_abstracts WHERE source_file = 'train')", _CONTENT_WORDS)}
    GROUP BY n_words, term HAVING n_rows >= 5 QUALIFY place <= 15)"""


def ingest_corpus_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the corpus to CSV datasets and re-ingest them into a single table, preserving every text."""
    scratch_dir = create_scratch_dir(spark, "ingest")
    raw, conditions = (
        read_with_inferred_schema(spark, tables, name)
        for name in ("raw_abstracts", "condition_names")
    )
    return ingest_corpus(
        spark,
        export_corpus(raw, conditions, f"{scratch_dir}/csv"),
        f"{scratch_dir}/corpus",
    )


INGEST_CORPUS_CSV_SQL = """
SELECT row_id, source_file AS original_split, condition_label, condition_name,
       nullif(medical_abstract, '') AS medical_abstract
FROM raw_abstracts LEFT JOIN condition_names USING (condition_label)"""


def corpus_report(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize corpus size, class imbalance, median length, multi-label texts and train/test leakage."""
    return profiling.summarize_corpus(*read_raw_corpus(spark, tables))


CORPUS_REPORT_SQL = f"""
WITH sizes AS (
    SELECT condition_name, count(*) AS n FROM raw_abstracts JOIN condition_names USING (condition_label)
    WHERE source_file = 'train' GROUP BY ALL),
texts AS (
    SELECT count(DISTINCT condition_label) AS n_labels, count(DISTINCT source_file) AS n_files
    FROM raw_abstracts WHERE medical_abstract IS NOT NULL GROUP BY medical_abstract)
SELECT (SELECT count(*) FROM raw_abstracts WHERE source_file = 'train') AS n_train,
       (SELECT count(*) FROM raw_abstracts WHERE source_file = 'test') AS n_test,
       (SELECT count(*) FROM condition_names) AS n_conditions,
       (SELECT first(condition_name ORDER BY n DESC, condition_name) FROM sizes) AS largest_condition,
       (SELECT first(condition_name ORDER BY n, condition_name) FROM sizes) AS smallest_condition,
       (SELECT max(n) / min(n) FROM sizes) AS imbalance_ratio,
       (SELECT quantile_cont(n_words::DOUBLE, 0.5) FROM {_LENGTHS} WHERE source_file = 'train') AS median_words,
       count(*) AS n_texts, count(*) FILTER (n_labels = 1) AS n_single_label,
       count(*) FILTER (n_labels > 1) AS n_multi_label, count(*) FILTER (n_files = 2) AS n_shared
FROM texts"""


def corpus_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows, distinct texts, nulls, blank texts and duplicate rows in each source file."""
    return profiling.profile_source_files(*read_raw_corpus(spark, tables))


CORPUS_PROFILE_SQL = f"""
SELECT source_file, count(*) AS n_rows, count(DISTINCT medical_abstract) AS n_distinct_texts,
       3 * count(*) - count(condition_label) - count(medical_abstract) - count(condition_name) AS n_null_cells,
       count(*) FILTER (coalesce({sql.strip("medical_abstract")}, '') = '') AS n_blank_texts,
       count(*) - count(DISTINCT (condition_label, medical_abstract)) AS n_repeated_rows
FROM raw_abstracts LEFT JOIN condition_names USING (condition_label) GROUP BY source_file"""


def text_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Return the character and word counts of each raw abstract."""
    return lengths.text_lengths(read_table(spark, tables, "raw_abstracts"), ["row_id"])


TEXT_LENGTHS_SQL = f"SELECT row_id, n_chars, n_words FROM {_LENGTHS}"


def describe_text_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact summary statistics of text length in the train file."""
    return lengths.describe_lengths(_read_train_abstracts(spark, tables))


DESCRIBE_TEXT_LENGTHS_SQL = f"""
SELECT measure, count(v) AS n_rows, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.95) AS p95,
       quantile_cont(v, 0.99) AS p99, max(v) AS max_value
FROM (VALUES ('n_chars'), ('n_words')) measures(measure)
LEFT JOIN (SELECT unnest(['n_chars', 'n_words']) AS measure, unnest([n_chars, n_words])::DOUBLE AS v
           FROM {_LENGTHS} WHERE source_file = 'train') USING (measure)
GROUP BY measure"""


def word_count_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Build a 45-bin histogram of word counts in the train file, capped at the 99th percentile."""
    return lengths.word_count_histogram(_read_train_abstracts(spark, tables))


WORD_COUNT_HISTOGRAM_SQL = sql.capped_histogram(
    f"SELECT n_words AS v FROM {_LENGTHS} WHERE source_file = 'train'"
)


def word_count_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics of word counts in the train file for each condition in the lookup table."""
    conditions = broadcast_if_small(read_table(spark, tables, "condition_names"))
    joined = _read_train_abstracts(spark, tables).join(conditions, "condition_label")
    return lengths.word_count_box_plot_stats(
        joined, ["condition_label", "condition_name"]
    )


WORD_COUNT_BOX_STATS_SQL = sql.box_plot_stats(
    f"""SELECT condition_label, condition_name, n_words::DOUBLE AS v
        FROM {_LENGTHS} JOIN condition_names USING (condition_label) WHERE source_file = 'train'""",
    by="condition_label, condition_name",
)


def condition_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count and proportion of each condition in the train and test files."""
    return profiling.condition_shares(*read_raw_corpus(spark, tables))


CONDITION_DISTRIBUTION_SQL = """
SELECT *, n_train / nullif(sum(n_train) OVER (), 0) AS train_share,
       n_test / nullif(sum(n_test) OVER (), 0) AS test_share
FROM (SELECT condition_label, condition_name, count(*) FILTER (source_file = 'train') AS n_train,
             count(*) FILTER (source_file = 'test') AS n_test
      FROM condition_names LEFT JOIN raw_abstracts USING (condition_label) GROUP BY ALL)"""


def label_multiplicity(spark: SparkSession, tables: str) -> DataFrame:
    """Count texts by their number of distinct condition labels."""
    return profiling.label_multiplicity(read_table(spark, tables, "raw_abstracts"))


LABEL_MULTIPLICITY_SQL = """
SELECT n_labels, count(*) AS n_texts, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT count(DISTINCT condition_label) AS n_labels FROM raw_abstracts
      WHERE medical_abstract IS NOT NULL GROUP BY medical_abstract)
GROUP BY n_labels"""


def train_test_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Measure leakage between the source files by counting train-only, shared and test-only texts."""
    return profiling.file_overlap(read_table(spark, tables, "raw_abstracts"))


TRAIN_TEST_OVERLAP_SQL = """
WITH train AS (SELECT medical_abstract FROM raw_abstracts WHERE source_file = 'train'),
test AS (SELECT medical_abstract FROM raw_abstracts WHERE source_file = 'test')
SELECT 'only_train' AS membership, count(medical_abstract) AS n_texts FROM (FROM train EXCEPT FROM test)
UNION ALL SELECT 'both', count(medical_abstract) FROM (FROM train INTERSECT FROM test)
UNION ALL SELECT 'only_test', count(medical_abstract) FROM (FROM test EXCEPT FROM train)"""


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 15 most frequent words in the train file, excluding stop words."""
    return features.top_terms(
        _read_train_abstracts(spark, tables), stop_words(spark, tables), n_words=1
    )


TOP_WORDS_SQL = f"SELECT * EXCLUDE (n_words) FROM {_TOP_PHRASES} WHERE n_words = 1"


def top_bigrams(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 15 most frequent bigrams in the train file."""
    return features.top_terms(
        _read_train_abstracts(spark, tables), stop_words(spark, tables), n_words=2
    )


TOP_BIGRAMS_SQL = f"SELECT * EXCLUDE (n_words) FROM {_TOP_PHRASES} WHERE n_words = 2"


def approx_distinct_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct texts per source file and overall, to size a labeling run without shuffling the corpus."""
    return profiling.estimate_distinct_texts(read_table(spark, tables, "raw_abstracts"))


def approx_length_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate text length percentiles per source file."""
    return lengths.estimate_lengths(
        read_table(spark, tables, "raw_abstracts"), ["source_file"]
    )


def _read_train_abstracts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_abstracts").where("source_file = 'train'")
