"""Line-level deduplication across documents, in pure Spark SQL.

Only 128-bit line hashes are sorted. Rows are range-partitioned by (hash, document, position) into sampled ranges of
equal size, so a line found in a third of all documents spans many ranges instead of causing skew. Each range is scanned
in order, and the first row of a hash identifies the document that keeps the line. Only the last hash of a range can
continue into a later one, so one row per range resolves those cases. The result is a compressed bitmap per document.

Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least `min_chars` code
points is kept only in the smallest `doc_id` that contains it, including any repeats within that document.

Edge cases: null or empty text counts as one empty line and is left unchanged. Rows with a null id are excluded from
deduplication. Rows that share an id count as one document, and each gets its result. There is no length limit, other
columns are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, length

from acuity.functions.sql import inline_rows
from acuity.llm.documents import (
    DOC_KEY_COLUMNS,
    nest_rows,
    select_key_and_text,
    unnest_with_text,
    join_doc_results,
)
from acuity.llm.storage import TableStore
from acuity.operators.ordering import sampled_ranges

MIN_CHARS = 10

_TRIMMED_LINE_SQL = r"btrim(line, ' \t\n\u000B\u000C\r')"

# `lower` is much faster than `translate`, but is only safe on ASCII lines because it also changes non-ASCII letters.
_LOWERCASED_LINE_SQL = (
    "if(octet_length(line) = length(line), lower(line), "
    f"translate(line, '{ascii_uppercase}', '{ascii_lowercase}'))"
)

# Decompress the bitmap by restoring its all-ones words, then keep the lines whose bit is set or lies past its end.
_DENSE_BITMAP_SQL = """
    flatten(transform(keep, (entry, i) ->
        array_append(array_repeat(-1L, entry.word - nvl(get(keep, i - 1).word + 1, 0)), entry.bits)))
"""
_KEPT_LINES_SQL = f"""
    transform(array({_DENSE_BITMAP_SQL}), words ->
        filter(lines, (line, i) -> getbit(nvl(get(words, shiftright(i, 6)), -1L), i % 64) = 1))[0]
"""


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the document key, `n_dropped` and the `keep` bitmap for each document with lines to drop.

    Bit b of word w is set if line 64 w + b is kept. All-ones words are omitted, so `keep` is a sorted list of
    (`word`, `bits`), and documents with no lines to drop have no row.
    """
    hashes = TableStore.lasting(docs.sparkSession, "line-dedup").put(
        "hashes", _hash_lines(docs, min_chars)
    )
    bitmap_words = (
        _find_duplicate_lines(hashes)
        .groupBy(*DOC_KEY_COLUMNS, expr("shiftright(position, 6) AS word"))
        .agg(expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
    )
    return bitmap_words.groupBy(*DOC_KEY_COLUMNS).agg(
        expr("sum(64 - bit_count(bits)) AS n_dropped"),
        expr("sort_array(collect_list(struct(word, bits))) AS keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_lines` before filtering, `n_dropped`, the remaining `text` and the original `row` per row."""
    rows = join_doc_results(nest_rows(docs), bitmaps).withColumn(
        "lines", expr(r"split(nvl(row.text, ''), '\n')")
    )
    output_exprs = {
        "n_lines": "bigint(size(lines))",
        "n_dropped": "nvl(n_dropped, 0)",
        "text": rf"if(keep IS NULL, nvl(row.text, ''), array_join({_KEPT_LINES_SQL}, '\n'))",
    }
    # Use a generator expression so that Spark does not evaluate these columns again in a downstream filter.
    return rows.selectExpr("doc_id", inline_rows([output_exprs]), "row")


def drop_duplicate_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop rows that become blank. The schema is preserved."""
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars)).where(
        r"n_dropped = 0 OR text RLIKE '\\S'"
    )
    return unnest_with_text(deduplicated, expr("if(n_dropped > 0, text, NULL)"))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    return (
        select_key_and_text(docs)
        .where("doc_id IS NOT NULL")
        .selectExpr(
            *DOC_KEY_COLUMNS, r"posexplode(split(text, '\n')) AS (position, line)"
        )
        .withColumn("line", expr(_TRIMMED_LINE_SQL))
        .where(length("line") >= min_chars)
        .withColumn("line", expr(_LOWERCASED_LINE_SQL))
        .selectExpr(
            "xxhash64(line) AS high",
            "xxhash64(1, line) AS low",
            *DOC_KEY_COLUMNS,
            "position",
        )
    )


def _find_duplicate_lines(hashes: DataFrame) -> DataFrame:
    """Return the lines whose hash first occurs in another document."""
    hashes_with_range = hashes.withColumn(
        "range", sampled_ranges(hashes, ["high", "low", "doc_id", "position"])
    )
    # Small enough to broadcast: at most one row per range, and `sampled_ranges` creates at most 65,536 ranges.
    boundary_owners = (
        hashes_with_range.groupBy("range")
        .agg(expr("max(struct(high, low, ~doc_id AS reversed_id)) AS last"))
        .groupBy("last.high", "last.low")
        .agg(expr("min(~last.reversed_id) AS earlier_owner"))
    )
    range_owner_sql = "first(doc_id) OVER (PARTITION BY range, high, low ORDER BY doc_id, position ROWS UNBOUNDED PRECEDING)"
    return (
        hashes_with_range.repartition("range")
        .withColumn("owner", expr(range_owner_sql))
        .join(broadcast(boundary_owners), ["high", "low"], "left")
        .where("doc_id > least(owner, earlier_owner)")
    )
