"""Split large CSV files into records in parallel, even when quoted values contain line breaks.

Spark can split a file at line breaks, but a task cannot tell whether its block starts inside a quoted value. With
standard quoting, it does if and only if an odd number of quotes precedes it. The first pass counts each block's
quotes, and a running sum over that small table gives every block's initial quote state. The second pass joins each
block's lines into records. Records that span blocks are reassembled from boundary fragments saved by the first pass.
No other text is shuffled, and the driver, which already holds the list of blocks, collects at most one key per block.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from acuity.functions.sql import exprs
from acuity.sources.scratch import materialize

log = logging.getLogger(__name__)

# Maximum size of the fragment that the first pass saves from each end of a block.
MAX_LOOSE_BYTES = 4 * 1024**2

# Match lines in which every quote opens a value, closes one or is doubled. The first `STANDARD_LINES` pattern is for
# lines that start outside a quoted value, and the second for lines that start inside one.
_QUOTED_REST = r'(?:[^"]|"")*'
_FIELDS = rf'(?:(?:"{_QUOTED_REST}"|[^",]*),)*(?:"{_QUOTED_REST}(?:"\r?)?|[^",]*)'
STANDARD_LINES = (rf"^{_FIELDS}$", rf'^{_QUOTED_REST}(?:"\r?|",{_FIELDS})?$')

_SURVEY = pa.schema(
    {
        "n_turns": pa.int64(),
        "is_standard": pa.list_(pa.bool_()),
        "header": pa.binary(),
        "head": pa.binary(),
        "tail": pa.binary(),
        "tail_line": pa.int64(),
    }
)
_RECORDS = pa.schema({"line_no": pa.int64(), "record": pa.binary()})

Batches = Iterator[pa.RecordBatch]


def split_csv_records(lines: DataFrame) -> DataFrame | None:
    """Return each non-header `record` in a text scan, with its `file` and a `position` that increases within the file.

    `file` holds the `file_path` and any partition columns. Return None if the files must be read sequentially because
    quoting is non-standard, headers differ, or a record that spans blocks is too large.
    """
    file_expr = "struct(_metadata.file_path, * EXCEPT (value)) AS file"
    lines = lines.selectExpr(
        f"struct({file_expr}, _metadata.file_block_start AS start) AS block",
        "binary(value) AS line",
    )
    prior_toggles = "sum(n_turns) OVER (PARTITION BY block.file ORDER BY block.start) - n_turns AS turns_before"
    summary_df = lines.mapInArrow(
        _summarize_blocks, _schema_with_block(lines, _SURVEY)
    ).selectExpr("*", prior_toggles)
    blocks_df = materialize(
        summary_df.selectExpr("*", "turns_before % 2 = 1 AS starts_inside"),
        "csv-blocks",
    )

    # Fragments of the same record share a cumulative quote toggle count, which serves as their grouping key (`seam`).
    heads_df = blocks_df.where("starts_inside").selectExpr(
        "block", "turns_before AS seam", "0L AS line_no", "head AS part"
    )
    tails_df = blocks_df.selectExpr(
        "block", "turns_before + n_turns AS seam", "tail_line", "tail"
    )
    fragments_df = heads_df.union(tails_df.where("n_turns > 0 AND seam % 2 = 1"))
    is_standard = (
        "every(is_standard[int(starts_inside)]) AND sum(n_turns) % 2 = 0 AS is_standard"
    )
    per_file_df = blocks_df.groupBy("block.file").agg(
        *exprs(is_standard, "max(header) AS header")
    )
    is_uniform, header = per_file_df.selectExpr(
        "every(is_standard) AND min(header) = max(header)", "min(header)"
    ).first()
    if (
        not is_uniform
        or not _is_single_line_header(header)
        or not fragments_df.where("part IS NULL").isEmpty()
    ):
        log.warning("these CSV files cannot be divided, so each is read by one task")
        return None

    continuation_keys = (
        blocks_df.where("starts_inside")
        .select("block.file.file_path", "block.start")
        .collect()
    )
    broadcast_keys = lines.sparkSession.sparkContext.broadcast(
        {*map(tuple, continuation_keys)}
    )
    complete_df = lines.mapInArrow(
        lambda batches: _extract_complete_records(batches, broadcast_keys.value),
        _schema_with_block(lines, _RECORDS),
    )
    # A block's lines start after its first byte and take at least one byte each, so positions never overlap the next block.
    position = "block.start + int(block.start > 0) + line_no"
    sorted_fragments = "CAST(sort_array(collect_list(struct(block.start, part))).part AS array<string>)"
    spanning_df = fragments_df.groupBy("block.file", "seam").agg(
        *exprs(f"min({position})", rf"array_join({sorted_fragments}, '\n')")
    )
    records_df = complete_df.selectExpr(
        "block.file", f"{position} AS position", "string(record) AS record"
    )
    # Match Spark's CSV reader, which also normalizes a file's line endings to LF inside values.
    record_expr = (
        r"regexp_replace(record, '\r(?=\n|\\z)', '')"
        if header.endswith(b"\r")
        else "record"
    )
    records_df = records_df.union(spanning_df.drop("seam")).selectExpr(
        "file", "position", f"{record_expr} AS record"
    )
    return records_df.where("position > 0 AND record != ''")


def _is_single_line_header(header: bytes) -> bool:
    return bool(header.strip()) and b"\r" not in header[:-1]


def _schema_with_block(lines: DataFrame, arrow_schema: pa.Schema) -> StructType:
    return StructType([lines.schema["block"], *from_arrow_schema(arrow_schema)])


def _group_by_block(
    batches: Batches,
) -> Iterator[tuple[tuple[str, int], Iterable[pa.RecordBatch]]]:
    """Slice batches at block boundaries and group the slices by (file path, start offset)."""

    def slice_batches() -> Batches:
        for batch in filter(len, batches):
            path_ids = (
                batch["block"]
                .field("file")
                .field("file_path")
                .dictionary_encode()
                .indices
            )
            boundaries = (
                np.flatnonzero(
                    np.diff(path_ids) | np.diff(batch["block"].field("start"))
                )
                + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def get_block_key(batch: pa.RecordBatch) -> tuple[str, int]:
        block = batch["block"][0]
        return block["file"]["file_path"].as_py(), block["start"].as_py()

    return groupby(slice_batches(), get_block_key)


def _quote_parity(lines: pa.Array) -> np.ndarray:
    """Return 1 for each line with an odd number of quotes, which toggles the quote state, and 0 otherwise."""
    return pc.count_substring(lines, '"').to_numpy() % 2


def _join_lines(lines: pa.Array, offsets: Iterable[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), lines.cast(pa.binary())
        ),
        b"\n",
    )


def _extend_fragment(end: bytes | None, lines: pa.Array) -> bytes | None:
    """Append lines to the fragment `end`, each preceded by a newline. Return None once it exceeds the size limit."""
    if end is None or not len(lines):
        return end
    extended = end + b"\n" + _join_lines(lines, [0, len(lines)])[0].as_py()
    return extended if len(extended) <= MAX_LOOSE_BYTES else None


def _summarize_blocks(batches: Batches) -> Batches:
    """Yield each block's quote toggle count, quoting validity for both initial states, and boundary fragments.

    The head fragment ends at the first line that toggles the quote state, and the tail fragment starts at the last.
    """
    for (_, start), block_batches in _group_by_block(batches):
        n_lines, n_toggles, is_standard, header, head, tail, tail_line = (
            0,
            0,
            [True, True],
            None,
            b"",
            None,
            None,
        )
        for batch in block_batches:
            lines = batch["line"]
            toggles = _quote_parity(lines)
            toggle_indices, prior_parity = (
                np.flatnonzero(toggles),
                (n_toggles + np.cumsum(toggles) - toggles) % 2,
            )
            matches = [
                np.asarray(pc.match_substring_regex(lines, pattern))
                for pattern in STANDARD_LINES
            ]
            is_standard = [
                is_standard[state]
                and bool(np.choose(prior_parity ^ state, matches).all())
                for state in (0, 1)
            ]
            if not start and not n_lines:
                header = lines[0].as_py()
            if not n_toggles:
                head = _extend_fragment(
                    head,
                    lines[: toggle_indices[0] + 1] if len(toggle_indices) else lines,
                )
            if len(toggle_indices):
                tail = _extend_fragment(b"", lines[toggle_indices[-1] :])
                tail_line = n_lines + toggle_indices[-1]
            else:
                tail = _extend_fragment(tail, lines)
            n_lines = n_lines + len(lines)
            n_toggles = n_toggles + len(toggle_indices)
        summary = (
            n_toggles,
            is_standard,
            header,
            head and head[1:],
            tail and tail[1:],
            tail_line,
        )
        yield pa.record_batch(
            [[value] for value in summary], schema=_SURVEY
        ).add_column(0, "block", batch["block"][:1])


def _extract_complete_records(
    batches: Batches, continuation_keys: set[tuple[str, int]]
) -> Batches:
    """Yield the records fully contained in one block, each with its starting line number within the block.

    `continuation_keys` identifies the blocks that start inside a quoted value.
    """
    for block_key, block_batches in _group_by_block(batches):
        n_to_skip = int(block_key in continuation_keys)
        n_consumed = 0
        pending_lines = []
        for batch in block_batches:
            lines = pa.concat_arrays([*pending_lines, batch["line"]])
            offsets = np.append(
                0,
                np.flatnonzero((n_to_skip + np.cumsum(_quote_parity(lines))) % 2 == 0)
                + 1,
            )
            pending_lines = [lines[offsets[-1] :]]
            if len(offsets) > 1:
                records = pa.record_batch(
                    [n_consumed + offsets[:-1], _join_lines(lines, offsets)],
                    schema=_RECORDS,
                )[n_to_skip:]
                yield records.add_column(
                    0, "block", batch["block"].take(np.zeros(len(records), int))
                )
                n_to_skip = 0
                n_consumed = n_consumed + offsets[-1]
