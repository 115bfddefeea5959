"""Main text extraction from web pages, using wrapper induction over all pages of each host.

1. Pages are parsed without a shuffle (`dom`) and reduced to outlines: their trees, with text replaced by hashes.
2. Each host's pivot is the smallest page with its most common layout. Every distinct page is aligned with the pivot.
3. Slot statistics are computed with regular aggregations, so even a large host is distributed across all tasks, and
   the result does not depend on partitioning.
4. Each page is joined with its slot statistics and its article is extracted (`wrappers`). Only this step shuffles text.

Edge cases: null or empty markup produces empty text, and malformed markup is parsed on a best-effort basis. A page with
no host, or the only page on its host, is handled using its own structure alone. Every row is returned, regardless of
id. Duplicate pages and versions with the same headings do not cause an article to be classified as template text. Ties
between slots go to the first. There is no length or depth limit, other columns are ignored, and empty input produces
empty output.
"""

from __future__ import annotations

import marshal
from collections.abc import Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lower, regexp_extract, struct
from pyspark.sql.pandas.types import from_arrow_schema

from acuity.functions.sql import exprs
from acuity.llm.arrays import Batches, slice_batches
from acuity.llm.dom import TextBlock, Container, Page, read_page
from acuity.llm.storage import TableStore
from acuity.llm.tree_matching import Node
from acuity.llm.wrappers import (
    CONSTANT_MIN_PAGES,
    CONSTANT_MIN_PERCENT,
    SlotStats,
    extract_article_text,
    layout_hash,
    build_outline,
    assign_slot_ids,
    text_hash,
)

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]{1,253})"
)
_NUMBER = pa.int64()
_NUMBERS = pa.list_(pa.int64())
_OUTLINE_SCHEMA = pa.schema(
    {"host": _NUMBER, "key": _NUMBER, "layout": _NUMBER, "outline": pa.binary()}
)
_CONTAINER_SCHEMA = pa.schema(
    {
        "key": _NUMBER,
        "box": pa.int32(),
        "slot": _NUMBER,
        "headings": _NUMBER,
        "text": _NUMBERS,
        "n_chars": _NUMBERS,
    }
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract articles from (`page_id`, `url`, `html`) rows. Return the id, URL and `text`, with one line per block."""
    host = regexp_extract(lower("url"), _HOST_PATTERN, 1).alias("host")
    html = col("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), host, html
    )
    with TableStore.temporary(pages.sparkSession, "wrappers") as store:
        outlines = pages.select("host", "html").mapInArrow(
            _extract_outlines, from_arrow_schema(_OUTLINE_SCHEMA)
        )
        outlines = store.put("outlines", outlines)
        # Materialize both sides of each join so that adaptive query execution can split a skewed host or slot.
        pivots = store.put("pivots", _select_pivot_outlines(outlines))
        aligned = outlines.join(pivots.hint("merge"), "host").mapInArrow(
            _align_containers, from_arrow_schema(_CONTAINER_SCHEMA)
        )
        containers = store.put("boxes", aligned.distinct())
        slot_stats = store.put("slots", _compute_slot_stats(containers, store))
        stats_agg = collect_list(struct("box", *SlotStats._fields)).alias("slots")
        stats_by_page = (
            containers.select("key", "box", "slot")
            .join(slot_stats.hint("merge"), "slot")
            .groupBy("key")
            .agg(stats_agg)
        )
        stats_by_page = TableStore.lasting(pages.sparkSession, "slots").put(
            "by_page", stats_by_page
        )
    serialized_pages = pages.mapInArrow(
        _serialize_pages, "page_id long, url string, key long, page binary"
    )
    pages_with_stats = serialized_pages.join(stats_by_page.hint("merge"), "key", "left")
    return pages_with_stats.mapInArrow(
        _extract_articles, "page_id long, url string, text string"
    )


def _select_pivot_outlines(outlines: DataFrame) -> DataFrame:
    smallest_outline_sql = "min(struct(length(outline), outline)).outline AS pivot"
    layouts = outlines.groupBy("host", "layout").agg(
        *exprs("count(*) AS n_pages", smallest_outline_sql)
    )
    return layouts.groupBy("host").agg(
        expr("max_by(pivot, (n_pages, layout)) AS pivot")
    )


def _compute_slot_stats(containers: DataFrame, store: TableStore) -> DataFrame:
    """Compute the `SlotStats` fields for every slot that has text on more than one page."""
    aggs = exprs(
        "count(*) AS n_pages",
        "sum(aggregate(n_chars, 0L, (total, n) -> total + n)) AS all_chars",
    )
    slot_totals = store.put(
        "totals", containers.groupBy("slot").agg(*aggs).where("n_pages > 1")
    )
    aggs = exprs(
        "count(*) AS n",
        "sum(n_chars) AS n_chars",
        "min(hash(headings)) = max(hash(headings)) AS is_of_one",
    )
    text_counts = (
        containers.selectExpr("slot", "headings", "inline(arrays_zip(text, n_chars))")
        .groupBy("slot", "text")
        .agg(*aggs)
    )
    # Each constant text appears on most of a slot's pages, so these lists hold little more than one page's worth.
    list_aggs = exprs(
        "collect_list(text) AS constant",
        "collect_list(text) FILTER (WHERE is_of_one) AS of_one_article",
    )
    constant_texts = (
        store.put("repeated", text_counts.where(f"n >= {CONSTANT_MIN_PAGES}"))
        .join(slot_totals, "slot")
        .where(f"100 * n >= {CONSTANT_MIN_PERCENT} * n_pages")
        .groupBy("slot")
        .agg(F.sum("n_chars").alias("constant_chars"), *list_aggs)
    )
    varying_chars_sql = (
        "(all_chars - nvl(constant_chars, 0)) / n_pages AS varying_chars"
    )
    return slot_totals.join(constant_texts, "slot", "left").selectExpr(
        "slot", "n_pages", varying_chars_sql, "constant", "of_one_article"
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Page]]:
    """Yield (host hash, page key, parsed page) for each row. Duplicate pages on the same host share a key."""
    for host, html in zip(
        batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True
    ):
        page = read_page(html and html.decode(errors="replace"))
        key = text_hash(f"{host} {page}")
        yield text_hash(host) if host else key, key, page


def _to_plain_tuples(*record_lists: Sequence[tuple]) -> list[list[tuple]]:
    return [[*map(tuple, records)] for records in record_lists]


def _extract_outlines(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        rows = []
        for host, key, page in _parse_pages(batch):
            nodes, sizes, headings = build_outline(page)
            # Marshal version 2 serializes equal values to identical bytes, which pivot selection relies on.
            rows.append(
                (
                    host,
                    key,
                    layout_hash(nodes),
                    marshal.dumps([*_to_plain_tuples(nodes), sizes, headings], 2),
                )
            )
        yield pa.record_batch([*map(list, zip(*rows))], schema=_OUTLINE_SCHEMA)


def _align_containers(batches: Batches) -> Batches:
    """Align each outline with its host's pivot, and emit one row per container that has text."""
    for batch in slice_batches(batches, "outline"):
        containers = []
        for row in batch.to_pylist():
            (nodes, sizes, headings), (pivot, *_) = marshal.loads(
                row["outline"]
            ), marshal.loads(row["pivot"])
            nodes = [*map(Node._make, nodes)]
            for container_idx, slot_id in enumerate(
                assign_slot_ids(nodes, [*map(Node._make, pivot)], row["host"])
            ):
                if sizes[container_idx]:
                    containers.append(
                        (
                            row["key"],
                            container_idx,
                            slot_id,
                            headings,
                            nodes[container_idx].texts,
                            sizes[container_idx],
                        )
                    )
        if containers:
            yield pa.record_batch(
                [*map(list, zip(*containers))], schema=_CONTAINER_SCHEMA
            )


def _serialize_pages(batches: Batches) -> Batches:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches, "html"):
        keys, pages = zip(
            *(
                (key, compress(marshal.dumps(_to_plain_tuples(*page))))
                for _, key, page in _parse_pages(batch)
            )
        )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "key": keys,
                "page": pages,
            }
        )


def _extract_articles(batches: Batches) -> Batches:
    decompress = zstandard.ZstdDecompressor().decompress

    def extract_article(serialized_page: bytes, stats_rows: list[dict] | None) -> str:
        containers, blocks = marshal.loads(decompress(serialized_page))
        slot_stats = {
            container_idx: SlotStats(
                n_pages, varying_chars, {*(constant or ())}, {*(of_one_article or ())}
            )
            for container_idx, n_pages, varying_chars, constant, of_one_article in map(
                dict.values, stats_rows or ()
            )
        }
        return extract_article_text(
            Page([*map(Container._make, containers)], [*map(TextBlock._make, blocks)]),
            slot_stats,
        )

    for batch in slice_batches(batches, "page"):
        texts = map(
            extract_article, batch["page"].to_pylist(), batch["slots"].to_pylist()
        )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
