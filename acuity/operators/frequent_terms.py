"""Find the exact top-k terms of a corpus without shuffling the rare terms.

Most distinct bigrams occur only once or twice, so each task keeps a bounded-size summary (Misra and Gries 1982) and
tracks its maximum undercount. Summaries are merged by addition (Agarwal et al. 2012). Their top terms become the
candidates, which a second pass counts exactly. The undercounts give an upper bound on every other term, which proves
that the candidates contain the top k. If the distribution is too flat for that proof, all terms are counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull, lit

from acuity.functions.sql import exprs
from acuity.functions.terms import Analyzer

TEXT = "medical_abstract"

# Counters per candidate term in each task's summary. The total is clamped to these limits.
COUNTERS_PER_TERM = 25
MIN_COUNTERS, MAX_COUNTERS = 1 << 18, 1 << 22

# Counting terms needs tens of times the input size in memory, so each task processes this many bytes at a time.
SLICE_BYTES = 2 * 1024**2

_TOTALS = "term string, doc_count bigint, total_count bigint"
_SUMS = "sum(doc_count) AS doc_count", "sum(total_count) AS total_count"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TermSelection:
    """Criteria for the `k` most frequent terms found in `min_rows` to `max_rows` rows. Ties break by code point."""

    k: int
    min_rows: int = 1
    max_rows: int = 2**63 - 1

    @property
    def shortlist_size(self) -> int:
        """Number of candidates to keep. By Zipf's law, the last is about half as frequent as the k-th term."""
        return 2 * self.k + 100


@dataclass(frozen=True)
class TermCandidates:
    """Candidate terms with exact `doc_count` and `total_count`. No other term occurs more than `ceiling` times."""

    totals: pa.Table
    ceiling: int

    def winners(self, selection: TermSelection) -> pa.Table | None:
        """Return the selected terms, most frequent first, or None if a non-candidate term might also qualify."""
        doc_count = pc.field("doc_count")
        eligible = self.totals.filter(
            (doc_count >= selection.min_rows) & (doc_count <= selection.max_rows)
        )
        top_k = eligible.sort_by(
            [("total_count", "descending"), ("term", "ascending")]
        ).slice(0, selection.k)
        threshold = (
            top_k["total_count"][-1].as_py()
            if len(top_k) == selection.k
            else selection.min_rows
        )
        return top_k if self.ceiling < threshold else None


def slice_batches(batches: Batches) -> Batches:
    """Split batches at row boundaries into slices of about `SLICE_BYTES` of text."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[TEXT]).fill_null(0).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff((sizes.cumsum() - sizes) // SLICE_BYTES)) + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, end - start)


def most_frequent_terms(
    df: DataFrame, analyzer: Analyzer, selection: TermSelection
) -> pa.Table:
    """Return each selected `term` with its `doc_count` (document frequency) and `total_count` (occurrences)."""
    selected_terms = find_candidate_terms(
        df, analyzer, selection.shortlist_size
    ).winners(selection)
    return (
        count_all_terms(df, analyzer, selection)
        if selected_terms is None
        else selected_terms
    )


def find_candidate_terms(
    df: DataFrame, analyzer: Analyzer, size: int
) -> TermCandidates:
    """Return the top `size` terms of the merged summaries. The second pass is skipped if no summary overflowed."""
    n_counters = min(max(COUNTERS_PER_TERM * size, MIN_COUNTERS), MAX_COUNTERS)

    def summarize_partition(batches: Batches) -> Batches:
        summary, undercount = None, 0
        for buffer in _buffer_term_totals(batches, analyzer, n_counters):
            summary, decrement = _prune_summary(
                (
                    merge_term_totals(*buffer)
                    if summary is None
                    else merge_term_totals(summary, *buffer)
                ),
                n_counters,
            )
            undercount += decrement
        if summary is not None:
            yield from summary.to_batches()
            # Emit the undercount under a null term so that the same aggregation sums it across tasks.
            yield pa.record_batch([[None], [0], [undercount]], schema=summary.schema)

    merged_df = (
        df.select(TEXT)
        .mapInArrow(summarize_partition, _TOTALS)
        .groupBy("term")
        .agg(*exprs(*_SUMS))
    )
    top_rows = (
        merged_df.orderBy(isnotnull("term"), desc("total_count"), "term")
        .limit(size + 2)
        .toArrow()
    )
    counts = top_rows["total_count"].to_numpy()
    candidates = top_rows.slice(1, size)
    undercount = int(counts[:1].sum())
    max_excluded_count = int(counts[size + 1 :].sum())
    if undercount:
        candidates = recount_terms(
            df, analyzer, candidates["term"].combine_chunks(), lit(0)
        ).drop_columns("part")
    return TermCandidates(candidates, max_excluded_count + undercount)


def recount_terms(
    df: DataFrame, analyzer: Analyzer, terms: pa.Array, group_col: Column
) -> pa.Table:
    """Return exact totals of `terms` per value of `group_col`, a low-cardinality integer that is output as `part`."""

    def count_partition(batches: Batches) -> Batches:
        counts_by_group = {}
        for batch in slice_batches(batches):
            for group_id in batch["part"].unique().to_pylist():
                totals = _compute_term_totals(
                    batch[TEXT].filter(pc.equal(batch["part"], group_id)),
                    analyzer,
                    terms,
                )
                counts_by_group[group_id] = counts_by_group.get(group_id, 0) + np.array(
                    [totals["doc_count"], totals["total_count"]]
                )
        for group_id, (doc_count, total_count) in counts_by_group.items():
            totals = pa.record_batch(
                {"term": terms, "doc_count": doc_count, "total_count": total_count}
            )
            yield totals.append_column(
                "part", pa.array(np.full(len(terms), group_id))
            ).filter(doc_count > 0)

    subtotals_df = df.select(TEXT, group_col.alias("part")).mapInArrow(
        count_partition, f"{_TOTALS}, part bigint"
    )
    return subtotals_df.groupBy("part", "term").agg(*exprs(*_SUMS)).toArrow()


def count_all_terms(
    df: DataFrame, analyzer: Analyzer, selection: TermSelection
) -> pa.Table:
    """Compute the same result as `most_frequent_terms` by shuffling the partial totals of every term."""

    def compute_subtotals(batches: Batches) -> Batches:
        for buffer in _buffer_term_totals(batches, analyzer, MIN_COUNTERS):
            yield from merge_term_totals(*buffer).to_batches()

    totals_df = (
        df.select(TEXT)
        .mapInArrow(compute_subtotals, _TOTALS)
        .groupBy("term")
        .agg(*exprs(*_SUMS))
    )
    eligible_df = totals_df.where(
        col("doc_count").between(selection.min_rows, selection.max_rows)
    )
    return eligible_df.orderBy(desc("total_count"), "term").limit(selection.k).toArrow()


def merge_term_totals(*totals: pa.Table) -> pa.Table:
    """Sum partial totals into one row per term."""
    # Arrow's pool would otherwise retain the working memory from counting and merging, which adds up in a long task.
    pa.default_memory_pool().release_unused()
    by_term = pa.concat_tables(totals).group_by("term", use_threads=False)
    sums = by_term.aggregate([("doc_count", "sum"), ("total_count", "sum")])
    pa.default_memory_pool().release_unused()
    return sums.rename_columns(
        {"doc_count_sum": "doc_count", "total_count_sum": "total_count"}
    )


def _compute_term_totals(
    texts: pa.Array, analyzer: Analyzer, among: pa.Array | None = None
) -> pa.Table:
    entries, terms = analyzer.count(texts, among)
    doc_count = np.bincount(entries.column, minlength=len(terms))
    total_count = np.bincount(entries.column, entries.value, len(terms)).astype(
        np.int64
    )
    return pa.table({"term": terms, "doc_count": doc_count, "total_count": total_count})


def _buffer_term_totals(
    batches: Batches, analyzer: Analyzer, n_terms: int
) -> Iterator[list[pa.Table]]:
    """Buffer per-slice totals and yield them once they reach `n_terms` rows, since merging every slice is slow."""
    buffer = []
    for batch in slice_batches(batches):
        buffer.append(_compute_term_totals(batch[TEXT], analyzer))
        if sum(map(len, buffer)) >= n_terms:
            yield buffer
            buffer.clear()
    if buffer:
        yield buffer


def _prune_summary(summary: pa.Table, n_counters: int) -> tuple[pa.Table, int]:
    """Decrement all counts so at most `n_counters` stay positive. Return the pruned summary and the decrement."""
    if len(summary) <= n_counters:
        return summary, 0
    counts = summary["total_count"].to_numpy()
    decrement = int(np.partition(counts, -n_counters - 1)[-n_counters - 1])
    return (
        summary.drop_columns("total_count")
        .append_column("total_count", [counts - decrement])
        .filter(counts > decrement),
        decrement,
    )
