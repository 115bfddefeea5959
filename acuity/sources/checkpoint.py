"""Labelling checkpoints, stored as committed chunks of labelled rows. Small chunks are compacted into larger ones.

With compaction, the number of folders listed and read on restart scales with the row count, not the commit count.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from acuity.functions.sql import Scalar
from acuity.sources import files
from acuity.sources.tables import (
    LABELED_SCHEMA,
    LABELED_TYPES,
    read_folders,
    write_with_metrics,
)

STAMP_FILE = "_stamp.json"

# Compact this many chunks with equal commit counts into one, unless the result would exceed the row limit.
COMPACTION_FAN_IN = 32
MAX_COMPACTION_ROWS = 32_000_000

# How long to retain a source chunk after compaction, so that in-flight reads can finish.
RETENTION_SECONDS = 3600

# Rows may come from a table written by another tool, so cast each column to its declared type and convert NaN to null.
STORED_COLUMN_EXPRS = [
    (
        f"nanvl(double({name}), NULL) AS {name}"
        if dtype == "double"
        else f"CAST({name} AS {dtype}) AS {name}"
    )
    for name, dtype in LABELED_TYPES.items()
]


class ChunkName(NamedTuple):
    """Identifier of a chunk holding `n_commits` consecutive commits from one run, ending at commit `chunk_no`.

    `first_run` is the most recent run that started from scratch; chunks from earlier runs are ignored.
    """

    first_run: int
    run_no: int
    chunk_no: int
    n_commits: int = 1

    @classmethod
    def parse(cls, name: str) -> ChunkName:
        return cls(*map(int, name.removeprefix("chunk-").split("-")))

    def __str__(self) -> str:
        numbers = self if self.n_commits > 1 else self[:-1]
        return "-".join(["chunk", *(f"{number:05d}" for number in numbers)])

    def covers(self, other: ChunkName) -> bool:
        return (
            self.run_no == other.run_no
            and self.chunk_no - self.n_commits < other.chunk_no <= self.chunk_no
        )


def get_active_chunks(chunks: Iterable[ChunkName]) -> list[ChunkName]:
    """Return the chunks not superseded by compaction, oldest first. Together they cover every commit exactly once."""
    active_chunks: list[ChunkName] = []
    for chunk in sorted(chunks, reverse=True):
        if not active_chunks or not active_chunks[-1].covers(chunk):
            active_chunks.append(chunk)
    return active_chunks[::-1]


@dataclass
class Checkpoint:
    """A single run's view of a checkpoint folder. Only one run may write to a folder at a time.

    Each chunk is written to a new folder and becomes visible only once committed. A crash therefore loses at most the
    in-progress chunk, and a crash during compaction loses nothing. A run compacts and deletes only its own chunks.
    """

    spark: SparkSession
    path: str
    next_chunk: ChunkName
    fold_width: int = COMPACTION_FAN_IN
    max_fold_rows: int = MAX_COMPACTION_ROWS
    retention_seconds: float = RETENTION_SECONDS
    _own_rows: dict[ChunkName, int] = field(default_factory=dict, init=False)
    _expiring: deque[tuple[float, ChunkName]] = field(default_factory=deque, init=False)

    @classmethod
    def open(cls, spark: SparkSession, path: str, resume: bool = True) -> Checkpoint:
        """Start a run, resuming from committed chunks if `resume` is set. A missing folder is treated as empty."""
        all_chunks = [
            ChunkName.parse(name)
            for name in files.children(spark, path)
            if name.startswith("chunk-")
        ]
        run_no = max((chunk.run_no for chunk in all_chunks), default=0) + 1
        committed_folders = (
            files.list_committed_folders(spark, path) if resume and all_chunks else []
        )
        first_run = (
            max(map(ChunkName.parse, committed_folders)).first_run
            if committed_folders
            else run_no
        )
        return cls(spark, path, ChunkName(first_run, run_no, 1))

    def chunks(self) -> list[str]:
        """Return the paths of the active committed chunks that this run resumed from or wrote."""
        active_chunks = get_active_chunks(
            map(ChunkName.parse, files.list_committed_folders(self.spark, self.path))
        )
        return [
            self._folder(chunk)
            for chunk in active_chunks
            if chunk.first_run == self.next_chunk.first_run
        ]

    def read(self) -> DataFrame:
        """Read the rows committed so far, each with the `run_no` of the run that committed it."""
        return self._rows(self.chunks())

    def newest_stamp(self) -> dict[str, Scalar]:
        """Return the run metadata (teacher and settings) of the latest commit. Imported rows have no metadata."""
        path = f"{self.chunks()[-1]}/{STAMP_FILE}"
        return (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )

    def commit(
        self, labeled_df: DataFrame, run_metadata: dict[str, Scalar] | None = None
    ) -> int:
        """Commit labelled rows and `run_metadata` as this run's next chunk, and return the row count."""
        n_rows = self._store(labeled_df, self.next_chunk, run_metadata)
        self.next_chunk = self.next_chunk._replace(
            chunk_no=self.next_chunk.chunk_no + 1
        )
        while source_chunks := self._due_for_folding():
            compacted_chunk = source_chunks[-1]._replace(
                n_commits=sum(chunk.n_commits for chunk in source_chunks)
            )
            self._store(
                self._rows([*map(self._folder, source_chunks)]),
                compacted_chunk,
                run_metadata,
            )
            for chunk in source_chunks:
                del self._own_rows[chunk]
                self._expiring.append(
                    (time.monotonic() + self.retention_seconds, chunk)
                )
        self._remove_expired()
        return n_rows

    def _folder(self, chunk: ChunkName) -> str:
        return f"{self.path}/{chunk}"

    def _rows(self, folders: list[str]) -> DataFrame:
        return read_folders(self.spark, folders, f"{LABELED_SCHEMA}, run_no int")

    def _store(
        self,
        labeled_df: DataFrame,
        chunk: ChunkName,
        run_metadata: dict[str, Scalar] | None,
    ) -> int:
        folder = self._folder(chunk)
        columns = [*STORED_COLUMN_EXPRS, f"{chunk.run_no} AS run_no"]
        n_rows = write_with_metrics(
            labeled_df, columns, folder, "count(*) AS n", replace=False
        )["n"]
        if run_metadata:
            files.write_json(self.spark, f"{folder}/{STAMP_FILE}", run_metadata)
        files.commit(self.spark, folder)
        self._own_rows[chunk] = n_rows
        return n_rows

    def _due_for_folding(self) -> list[ChunkName]:
        candidates = list(self._own_rows)[-self.fold_width :]
        is_tier_full = (
            len(candidates) == self.fold_width > 1
            and candidates[0].n_commits == candidates[-1].n_commits
        )
        return (
            candidates
            if is_tier_full
            and sum(map(self._own_rows.get, candidates)) <= self.max_fold_rows
            else []
        )

    def _remove_expired(self) -> None:
        while self._expiring and self._expiring[0][0] <= time.monotonic():
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.spark, self._folder(self._expiring.popleft()[1])
            )
            file_system.delete(hadoop_path, True)
