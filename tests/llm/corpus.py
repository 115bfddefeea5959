"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string

import duckdb

from acuity.llm.arrays import whole_groups
from tests.support import make_df, records

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row variant keep lines n_dropped new_text site n total doubt log_odds probability component kept length offset "
    "ids findings matches stratum group host shard cell score"
).split()

EDGE_CASE_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = [
        "ta",
        "re",
        "mi",
        "lo",
        "nu",
        "ké",
        "sor",
        "vin",
        "dal",
        "ße",
        "que",
        "the",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from a sequence of texts (with IDs starting at 0) or an ID-to-text dict."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def make_edge_case_rows():
    """Build rows covering nulls in every column, empty and very long texts, a duplicate and an ID with two texts."""
    shared_text = generate_text("shared", 70)
    long_text = "\n".join(generate_text(f"long{line}", 400) for line in range(150))
    texts = [
        (1, shared_text),
        (2, shared_text),
        (2, shared_text),
        (3, shared_text),
        (3, generate_text("other", 70)),
        (None, shared_text),
    ]
    texts += [
        (4, None),
        (5, ""),
        (6, " \t\n"),
        (7, long_text),
        (-(2**63), generate_text("lowest", 30)),
        (2**63 - 1, long_text),
    ]
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in texts
    ]
    return [*rows, (8, generate_text("bare", 40), None, None, None), (None,) * 5]


def make_edge_case_documents(spark):
    return with_conflicting_columns(
        make_df(spark, EDGE_CASE_SCHEMA, make_edge_case_rows())
    )


def make_empty_documents(spark):
    return make_df(spark, EDGE_CASE_SCHEMA, [])


def collect_by_id(df, key="doc_id"):
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_documents_sql(tables_dir, query):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{tables_dir}/documents.parquet'"
        )
        return connection.sql(query).to_arrow_table()


def make_group_size_guard(max_rows):
    """Return a `whole_groups` wrapper that fails the task if any group exceeds `max_rows`."""

    def checked_whole_groups(batches, keys):
        for rows, bounds in whole_groups(batches, keys):
            if (largest_group_size := max(bounds[1:] - bounds[:-1])) > max_rows:
                raise AssertionError(f"a group of {largest_group_size} rows")
            yield rows, bounds

    return checked_whole_groups


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
