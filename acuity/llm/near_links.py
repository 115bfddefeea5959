"""Find near-duplicate links between documents assigned to the same small tile.

Each tile is first screened using only sketches. Documents in a candidate pair are then joined to their shingles, and
the pairs are verified on the full sets. A tile emits only the links needed to connect its matches (a spanning forest).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from acuity.llm import set_sketch
from acuity.llm.arrays import (
    Batches,
    sizes_to_offsets,
    lists_to_ragged,
    matrix_from_binary,
    to_numpy_columns,
    parent_indices,
    concat_ranges,
    sums,
    ragged_to_lists,
    whole_groups,
)

TILE_KEY_COLUMNS = ["band", "bucket", "tile_row", "tile_column"]
PAIRS_PER_STEP = 8192


@dataclass(frozen=True)
class JaccardSimilarity:
    """Link documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    Banding and screening each miss a pair exactly at the threshold with probability `max_miss`, and miss more similar
    pairs far less often. There are no false positives.
    """

    shingle_words: int = 5
    percent: int = 80
    max_miss: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1
            and 0 < self.percent <= 100
            and 0 < self.max_miss < 0.5
        ):
            raise ValueError(f"invalid {self}")

    @property
    def bands(self) -> tuple[int, int]:
        """The number of LSH bands and the number of registers per band."""
        return set_sketch.choose_lsh_bands(self.percent / 100, self.max_miss)


def links_in_tiles(
    assignments: DataFrame, profiles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return verified links (`node`, `other`) between documents that share a tile but are in different components.

    Each row of `assignments` has a tile key, a `doc_id`, its current `component` and its `block`. A diagonal tile holds
    one block, which is compared with itself; any other tile holds two, which are compared with each other. `profiles`
    holds each document's `n_shingles`, `registers` and `shingles`. Each profile is replicated `n_copies` times and the
    join is salted on `copy`, so a document assigned to many tiles is spread across many tasks.
    """
    assignment_types = dict(assignments.dtypes)

    def join_and_partition_by_tile(df: DataFrame, *profile_columns: str) -> DataFrame:
        salted_profiles = profiles.selectExpr(
            "doc_id", *profile_columns, "explode(sequence(0L, n_copies - 1)) AS copy"
        )
        df = df.join(salted_profiles.hint("merge"), ["doc_id", "copy"])
        return df.repartition(*TILE_KEY_COLUMNS).sortWithinPartitions(
            *TILE_KEY_COLUMNS, "doc_id"
        )

    def screen_batches(batches: Batches) -> Batches:
        for tiles, tile_offsets in whole_groups(batches, TILE_KEY_COLUMNS):
            yield _screen_candidate_pairs(tiles, tile_offsets, similarity).select(
                [*assignment_types, "partners"]
            )

    def verify_batches(batches: Batches) -> Batches:
        for tiles, tile_offsets in whole_groups(batches, TILE_KEY_COLUMNS):
            links = np.array(
                list(_verify_candidate_pairs(tiles, tile_offsets, similarity.percent)),
                np.int64,
            ).reshape(-1, 2)
            yield pa.record_batch({"node": links[:, 0], "other": links[:, 1]})

    assignment_schema = ", ".join(map(" ".join, assignment_types.items()))
    candidates = join_and_partition_by_tile(
        assignments, "n_shingles", "registers"
    ).mapInArrow(screen_batches, f"{assignment_schema}, partners array<long>")
    return join_and_partition_by_tile(candidates, "shingles").mapInArrow(
        verify_batches, "node long, other long"
    )


def _screen_candidate_pairs(
    tiles: pa.RecordBatch, tile_offsets: np.ndarray, similarity: JaccardSimilarity
) -> pa.RecordBatch:
    """Return the rows that belong to a candidate pair. `partners` lists each row's candidates later in the tile."""
    column_names = (
        "doc_id",
        "component",
        "block",
        "band",
        "tile_row",
        "tile_column",
        "n_shingles",
    )
    ids, components, blocks, bands, tile_rows, tile_columns, sizes = to_numpy_columns(
        tiles, *column_names
    )
    registers = matrix_from_binary(tiles["registers"], set_sketch.REGISTER_DTYPE)
    band_hashes = set_sketch.hash_bands(registers, similarity.bands[1])
    row_indices = np.arange(len(tiles))
    n_later_rows = tile_offsets[1:][parent_indices(tile_offsets)] - row_indices - 1

    candidate_pairs = []
    for chunk in np.split(
        row_indices,
        np.flatnonzero(np.diff(np.cumsum(n_later_rows) // PAIRS_PER_STEP)) + 1,
    ):
        left, right = pairs = np.array(
            [
                np.repeat(chunk, n_later_rows[chunk]),
                concat_ranges(chunk + 1, n_later_rows[chunk]),
            ]
        )
        left, right = pairs = pairs[
            :,
            (components[left] != components[right])
            & (
                (blocks[left] != blocks[right])
                | (tile_rows[left] == tile_columns[left])
            )
            & (
                100 * sizes[pairs].min(axis=0)
                >= similarity.percent * sizes[pairs].max(axis=0)
            ),
        ]
        # A pair that collides in several bands is only evaluated in the first one.
        left, right = pairs = pairs[
            :, np.argmax(band_hashes[left] == band_hashes[right], axis=1) >= bands[left]
        ]
        likelihood = set_sketch.JointLikelihood(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        candidate_pairs.append(
            pairs[:, likelihood.allows(similarity.percent / 100, similarity.max_miss)]
        )

    left, right = pairs = np.concatenate(candidate_pairs, axis=1)
    partners = ragged_to_lists(
        ids[right], sizes_to_offsets(np.bincount(left, minlength=len(tiles)))
    )
    return tiles.append_column("partners", partners).filter(np.isin(row_indices, pairs))


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, tile_offsets: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    all_ids, all_components, all_partners = to_numpy_columns(
        tiles, "doc_id", "component", "partners"
    )
    all_shingles, all_set_offsets = lists_to_ragged(tiles["shingles"])
    for start, end in pairwise(tile_offsets):
        ids = all_ids[start:end]
        components = all_components[start:end].copy()
        vocabulary, shingle_ids = np.unique(
            all_shingles[all_set_offsets[start] : all_set_offsets[end]],
            return_inverse=True,
        )
        set_offsets = all_set_offsets[start : end + 1] - all_set_offsets[start]
        sizes = np.diff(set_offsets)
        last_seen_row = np.full(len(vocabulary), -1)
        for row, partners in enumerate(all_partners[start:end]):
            candidates = np.searchsorted(ids, partners)
            candidates = candidates[components[candidates] != components[row]]
            if not len(candidates):
                continue
            last_seen_row[shingle_ids[set_offsets[row] : set_offsets[row + 1]]] = row
            n_shared = sums(
                last_seen_row[
                    shingle_ids[
                        concat_ranges(set_offsets[candidates], sizes[candidates])
                    ]
                ]
                == row,
                sizes_to_offsets(sizes[candidates]),
            )
            for matched_row in candidates[
                100 * n_shared >= percent * (sizes[row] + sizes[candidates] - n_shared)
            ]:
                if components[matched_row] != components[row]:
                    components[components == components[matched_row]] = components[row]
                    yield ids[matched_row], ids[row]
