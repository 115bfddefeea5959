"""Near-duplicate detection with SetSketch.

1. Sketch each document's shingles, and collapse documents with identical shingle sets to one representative.
2. Bucket the representatives by LSH bands of their registers. Only those that share a bucket become candidates.
3. Compare every bucket member with the bucket's leader (its smallest id). This resolves a duplicate group of any size
   in linear work. Followers are split into blocks and the leader is replicated to each, so it is not a hot key.
4. If a bucket's followers still span several connected components, compare them pairwise in tiles of bounded size.
   Buckets are never truncated, and the largest component is never compared with itself.

Each comparison estimates the similarity from the joint likelihood of the two sketches, then verifies it on the full
shingle sets (see `near_links`). Shingles are compared by their 64-bit hashes after ASCII lowercasing.

Edge cases: a text that is null or has no words has an empty shingle set and matches nothing. A text shorter than one
shingle is treated as a single shingle. All rows with the same id count as one document; if their texts differ, the
text with the smallest hash is used. Rows with a null id are excluded. The threshold is inclusive. There is no length
limit, extra columns are ignored or passed through, and empty input produces empty output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, struct

from acuity.functions.sql import exprs
from acuity.llm import set_sketch
from acuity.llm.arrays import (
    Batches,
    matrix_to_binary,
    mix64,
    slice_batches,
    sums,
    ragged_to_lists,
)
from acuity.llm.components import connected_components
from acuity.llm.documents import (
    DOC_KEY_COLUMNS,
    nest_rows,
    select_key_and_text,
    join_doc_results,
)
from acuity.llm.near_links import JaccardSimilarity, links_in_tiles
from acuity.llm.storage import TableStore
from acuity.llm.words import WordSpans, shingle_sets

BUCKET_KEY_COLUMNS = ["band", "bucket"]

# Target number of documents per block. Every SHINGLES_PER_TILE_ENTRY shingles count as one additional document.
BLOCK_SIZE = 400
SHINGLES_PER_TILE_ENTRY = 1000

_PROFILE_TYPES = {
    "digest": "binary",
    "buckets": "array<long>",
    "registers": "binary",
    "shingles": "array<long>",
}


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_size: int = BLOCK_SIZE,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return each document's key columns, `n_rows`, `n_shingles`, `component_id` (its group's smallest id) and `kept`.

    `block_size` only controls how the work is partitioned and does not affect the result. `among` optionally restricts
    the search to the given document keys. It is joined to the sketches, which avoids shuffling the texts.
    """
    spark = docs.sparkSession
    texts = select_key_and_text(docs).where("doc_id IS NOT NULL")
    with TableStore.temporary(spark, "near-dedup") as store:
        sketches = _compute_profiles(texts, similarity, "digest", "buckets")
        if among is not None:
            sketches = join_doc_results(sketches, among, "left_semi")
        deduplicated = _min_row_per_key("doc_id", sketches, count_as="n_rows")
        doc_sketches, metrics = store.put_measured(
            "sketched", deduplicated, has_repeats="bool_or(n_rows > 1)"
        )
        representatives = store.put(
            "classes",
            _min_row_per_key(
                "digest", doc_sketches.where("n_shingles > 0"), count_as="n_documents"
            ),
        )
        members = _find_colliding_buckets(representatives, store)
        followers = members.where("doc_id != leader")
        pairs = store.put("pairs", followers.select("leader", "doc_id").distinct())
        candidates = store.put(
            "candidates", _plan_leader_blocks(representatives, pairs, block_size)
        )
        candidate_texts = join_doc_results(
            texts, candidates.select(*DOC_KEY_COLUMNS, "n_copies"), "inner"
        )
        profiles = _compute_profiles(
            candidate_texts, similarity, "registers", "shingles"
        )
        if metrics["has_repeats"]:
            # Otherwise every duplicate of a row would be assigned to the same tile.
            profiles = profiles.dropDuplicates(["doc_id"])
        profiles, leader_assignments = store.put(
            "profiles", profiles
        ), _assign_leader_tiles(pairs, candidates)
        components = _cluster_bucket_members(
            followers, leader_assignments, profiles, similarity, block_size, store
        )

        component_by_digest = store.put(
            "by_digest",
            _with_component(representatives, components).select("digest", "component"),
        )
        group_exprs = (
            "nvl(component, doc_id) AS component_id",
            "doc_id = component_id AS kept",
        )
        groups = doc_sketches.join(component_by_digest, "digest", "left").selectExpr(
            *DOC_KEY_COLUMNS, "n_rows", "n_shingles", *group_exprs
        )
        return TableStore.lasting(spark, "near-duplicates").put("groups", groups)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. The schema and null-id rows are preserved.

    Removing shared lines strips the very content that makes documents near-duplicates. When running after that step,
    pass its input as `originals`. A document is then also dropped if its original text was a near-duplicate of the
    original text of a document in `docs` with a smaller id.
    """
    retained = find_near_duplicate_groups(docs, similarity).where("kept")
    if originals is not None:
        original_groups = find_near_duplicate_groups(
            originals, similarity, among=_find_matching_originals(docs, originals)
        )
        retained = retained.join(
            original_groups.where("NOT kept").select("doc_id").hint("merge"),
            "doc_id",
            "left_anti",
        )
    nested_docs = nest_rows(docs.where("doc_id IS NOT NULL"))
    # Deduplicating rows sorts all the texts, so skip it when there are no duplicates.
    if not retained.where("n_rows > 1").isEmpty():
        nested_docs = nested_docs.dropDuplicates(DOC_KEY_COLUMNS)
    return (
        join_doc_results(nested_docs, retained.select(DOC_KEY_COLUMNS), "left_semi")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


def _find_matching_originals(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the keys of the originals that match a document in `docs` by id and contain all of its lines."""
    line_hashes = expr(
        r"array_distinct(transform(split(text, '\n'), line -> hash(line)))"
    )
    current_lines = (
        select_key_and_text(docs)
        .groupBy("doc_id")
        .agg(F.min(line_hashes).alias("lines_now"))
    )
    original_lines = (
        select_key_and_text(originals)
        .select(*DOC_KEY_COLUMNS, line_hashes.alias("lines_before"))
        .distinct()
    )
    matched = original_lines.join(current_lines.hint("merge"), "doc_id").where(
        "size(array_except(lines_now, lines_before)) = 0"
    )
    return matched.select(DOC_KEY_COLUMNS)


def _compute_profiles(
    texts: DataFrame, similarity: JaccardSimilarity, *profile_columns: str
) -> DataFrame:
    """Replace the `text` column with `n_shingles` and the requested `profile_columns`."""
    (n_bands, band_width), passthrough_types = similarity.bands, dict(
        texts.drop("text").dtypes
    )

    def profile_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingles, offsets = shingle_sets(
                WordSpans(pc.ascii_lower(batch["text"])), similarity.shingle_words
            )
            registers = set_sketch.sketch(shingles, offsets, n_bands * band_width)
            band_hashes = (
                set_sketch.hash_bands(registers, band_width).view(np.int64).ravel()
            )
            profile_arrays = {
                "digest": matrix_to_binary(
                    np.column_stack(
                        [sums(shingles, offsets), sums(mix64(shingles), offsets)]
                    )
                ),
                "buckets": ragged_to_lists(
                    band_hashes, np.arange(len(batch) + 1) * n_bands
                ),
                "registers": matrix_to_binary(registers),
                "shingles": ragged_to_lists(shingles.view(np.int64), offsets),
            }
            base_arrays = {name: batch[name] for name in passthrough_types} | {
                "n_shingles": np.diff(offsets)
            }
            yield pa.record_batch(
                base_arrays | {name: profile_arrays[name] for name in profile_columns}
            )

    output_types = (
        passthrough_types
        | {"n_shingles": "long"}
        | {name: _PROFILE_TYPES[name] for name in profile_columns}
    )
    return texts.mapInArrow(
        profile_batches, ", ".join(map(" ".join, output_types.items()))
    )


def _min_row_per_key(key: str, df: DataFrame, count_as: str) -> DataFrame:
    """Return the minimum row for each key, with the key's row count in the `count_as` column."""
    grouped = df.groupBy(key).agg(
        F.min(struct("*")).alias("least"), count("*").alias(count_as)
    )
    return grouped.select("least.*", count_as)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _find_colliding_buckets(representatives: DataFrame, store: TableStore) -> DataFrame:
    """Return the members of every bucket with more than one member, along with the bucket's `size` and `leader`.

    Both sides of the join are read from storage, which lets adaptive query execution split a skewed bucket.
    """
    banded = representatives.selectExpr(
        "doc_id", "posexplode(buckets) AS (band, bucket)"
    )
    buckets = (
        banded.groupBy(BUCKET_KEY_COLUMNS)
        .agg(*exprs("count(*) AS size", "min(doc_id) AS leader"))
        .where("size > 1")
    )
    return store.put(
        "members", banded.join(store.put("buckets", buckets), BUCKET_KEY_COLUMNS)
    )


def _cluster_bucket_members(
    followers: DataFrame,
    leader_assignments: DataFrame,
    profiles: DataFrame,
    similarity: JaccardSimilarity,
    block_size: int,
    store: TableStore,
) -> DataFrame:
    """Return the connected components of the graph formed by all links within buckets."""

    def materialize_links(
        table_name: str, assignments: DataFrame
    ) -> tuple[DataFrame, int]:
        links, metrics = store.put_measured(
            table_name, links_in_tiles(assignments, profiles, similarity), n="count(*)"
        )
        return links, metrics["n"]

    links, n_links = materialize_links("leader_links", leader_assignments)
    components = connected_components(links, n_links, store.section("around_leaders"))

    sized_followers = followers.where("size > 2").join(
        profiles.select("doc_id", "n_shingles"), "doc_id"
    )
    remaining = store.put(
        "rest", _with_component(sized_followers.drop("size", "leader"), components)
    )
    layouts, metrics = store.put_measured(
        "layouts",
        _plan_bucket_layouts(remaining, block_size),
        most_rows="nvl(max(n_rows), 0)",
    )
    if not metrics["most_rows"]:
        return components
    if metrics["most_rows"] > 1:
        remaining = store.put(
            "thinned",
            _prune_hot_buckets(remaining, layouts, profiles, similarity, store),
        )
        layouts = store.put(
            "thinned_layouts", _plan_bucket_layouts(remaining, block_size)
        )
    links, n_new_links = materialize_links(
        "other_links", _assign_block_pair_tiles(remaining, layouts)
    )
    if not n_new_links:
        return components
    return connected_components(
        links.union(components), n_links + n_new_links, store.section("with_the_rest")
    )


def _plan_leader_blocks(
    representatives: DataFrame, pairs: DataFrame, block_size: int
) -> DataFrame:
    """Return each leader or follower with its number of follower blocks (`n_blocks`) and replicas (`n_copies`).

    A leader can only match followers of a similar size, so its shingle count is used as an estimate of theirs.
    """
    endpoints = pairs.selectExpr(
        "inline(array((leader AS doc_id, 1 AS n), (doc_id AS doc_id, 0 AS n)))"
    )
    n_blocks = f"ceil(n_followers * ({SHINGLES_PER_TILE_ENTRY} + n_shingles) / {block_size * SHINGLES_PER_TILE_ENTRY})"
    return representatives.join(
        endpoints.groupBy("doc_id").agg(F.sum("n").alias("n_followers")), "doc_id"
    ).selectExpr(
        *DOC_KEY_COLUMNS,
        f"least({n_blocks}, n_followers) AS n_blocks",
        "greatest(ceil(sqrt(n_blocks)), 1) AS n_copies",
    )


def _assign_leader_tiles(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each block of followers to a tile together with its leader."""
    leaders = candidates.where("n_blocks > 0").selectExpr(
        "doc_id AS leader", "n_blocks", "n_copies"
    )
    follower_rows = pairs.join(leaders, "leader").selectExpr(
        "leader AS bucket",
        "1 + pmod(xxhash64(doc_id), n_blocks) AS tile_column",
        "1 AS block",
        "doc_id",
        "0L AS copy",
    )
    tiles = leaders.selectExpr("*", "explode(sequence(1L, n_blocks)) AS tile_column")
    leader_rows = tiles.selectExpr(
        "leader", "tile_column", "0", "leader", "tile_column % n_copies"
    )
    return follower_rows.union(leader_rows).selectExpr(
        "*", "0 AS band", "0 AS tile_row", "doc_id AS component"
    )


def _plan_bucket_layouts(members: DataFrame, block_size: int) -> DataFrame:
    """Plan the tile grid for each bucket that spans several components.

    `bulk` is the largest component. `n_rows` is the number of blocks needed for the other components, and `n_columns`
    the number needed for the whole bucket.
    """
    weights = members.groupBy(*BUCKET_KEY_COLUMNS, "component").agg(
        expr(f"sum({SHINGLES_PER_TILE_ENTRY} + n_shingles) AS weight")
    )
    block_weight = block_size * SHINGLES_PER_TILE_ENTRY
    layout_aggs = exprs(
        "max_by(component, (weight, component)) AS bulk",
        f"ceil((sum(weight) - max(weight)) / {block_weight}) AS n_rows",
        f"ceil(sum(weight) / {block_weight}) AS n_columns",
    )
    return weights.groupBy(BUCKET_KEY_COLUMNS).agg(*layout_aggs).where("n_rows > 0")


def _assign_block_pair_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Assign a tile to each pair of blocks in a bucket, skipping pairs that contain only its largest component."""
    return (
        members.join(layouts, BUCKET_KEY_COLUMNS)
        .selectExpr(
            "*",
            "pmod(xxhash64(doc_id), if(component = bulk, n_columns, n_rows)) AS block",
        )
        .selectExpr(
            "*",
            "explode(sequence(0L, if(block < n_rows, n_columns, n_rows) - 1)) AS facing",
        )
        .selectExpr(
            "*",
            "least(block, facing) AS tile_row",
            "greatest(block, facing) AS tile_column",
        )
        .selectExpr(
            *BUCKET_KEY_COLUMNS,
            "tile_row",
            "tile_column",
            "block",
            "doc_id",
            "component",
            "0L AS copy",
        )
    )


def _prune_hot_buckets(
    members: DataFrame,
    layouts: DataFrame,
    profiles: DataFrame,
    similarity: JaccardSimilarity,
    store: TableStore,
) -> DataFrame:
    """Prune the hot buckets caused by a frequently repeated passage, without losing any links.

    A document can only match if it shares at least the threshold fraction of its own shingles with the other document.
    If all other components in the hot buckets combined contain fewer than that, it has no match in those buckets.
    """
    flagged_members = members.join(
        layouts.selectExpr(*BUCKET_KEY_COLUMNS, "n_rows > 1 AS crowded"),
        BUCKET_KEY_COLUMNS,
    )
    shingles = (
        flagged_members.where("crowded")
        .select("doc_id", "component")
        .distinct()
        .join(profiles.hint("merge"), "doc_id")
        .selectExpr("doc_id", "component", "n_shingles", "explode(shingles) AS shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS is_shared")
    )
    eligibility = (
        shingles.join(
            store.put("shared_shingles", shingle_flags.where("is_shared")), "shingle"
        )
        .groupBy("doc_id")
        .agg(
            expr(f"100 * count(*) >= {similarity.percent} * max(n_shingles) AS hopeful")
        )
    )
    return (
        flagged_members.join(eligibility, "doc_id", "left")
        .where("NOT crowded OR hopeful")
        .select(members.columns)
    )
