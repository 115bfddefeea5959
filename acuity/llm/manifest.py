"""Merkle manifest for a dataset: one root digest that covers every row, plus compact inclusion proofs.

A row's leaf is the SHA-256 of its `LEAF_FIELDS`. The leaves of each source are sorted by id and hashed with a fan-out
of 16 until one digest remains, the source's subroot. The subroots are sorted by source and hashed into the root the
same way. Digests are hex strings, and a parent is the hash of its children's concatenated strings.

The tree is content-addressed: a record lists the children of a digest, and identical subtrees at the same level share
one record. A leaf's address is its source's rank followed by its rank within that source, in hex. Proofs are built by
descending from the root: each digit selects a child, and its siblings form one segment of the path. Requests with a
common address prefix share their traversal, so each node is looked up once and the root does not become a hot key.
Ranks are computed over sampled ranges, so a large source is spread across many tasks. Only digests are shuffled, and
each step reads only its own level.

Edge cases: every row gets a leaf, including duplicates. A null is hashed as `-` and is distinct from any value. Null
sources and ids sort first, and rows with the same id sort by leaf digest. There is no length limit, and extra columns
are ignored. An empty table has no root and no leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    col,
    concat_ws,
    expr,
    left,
    lit,
    monotonically_increasing_id,
    sha2,
    when,
)

from acuity.llm.storage import TableStore
from acuity.operators.frames import create_literal_df, broadcast_if_small, union_all
from acuity.operators.ordering import with_cumulative_weight, sampled_ranges
from acuity.sources import files

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SUMMARY_FILE = "manifest.json"

_TABLE_SCHEMAS = {
    "leaves": "doc_id long, leaf string, address string, depth int",
    "records": "digest string, children array<string>, depth int",
}


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle tree.

    `leaves` holds each row's `doc_id`, `leaf` and `address`. `records` maps each internal `digest` to its `children`.
    Subroots are `subroot_depth` levels below the root, and `height` is the maximum leaf depth.
    """

    root: str | None
    subroot_depth: int
    height: int
    leaves: DataFrame
    records: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        files.require_path(spark, f"{folder}/{SUMMARY_FILE}", "manifest")
        tables = {
            name: spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**files.read_json(spark, f"{folder}/{SUMMARY_FILE}"), **tables)


def leaf_digest() -> Column:
    """Return a row's leaf digest. Fields are prefixed with their byte length so that the encoding is unambiguous."""
    fields = (
        f"nvl(concat(octet_length(string({name})), ':', string({name})), '-')"
        for name in LEAF_FIELDS
    )
    return expr(f"sha2(concat({', '.join(fields)}), 256)")


def build_manifest(docs: DataFrame, folder: str | None = None) -> Manifest:
    """Build the manifest of `docs` and write it to a new `folder`, or to application-scoped storage by default."""
    spark = docs.sparkSession
    output_store = (
        TableStore(folder) if folder else TableStore.lasting(spark, "manifest")
    )
    with TableStore.temporary(spark, "manifest-levels") as store:
        # Once materialized, `serial` breaks ties between duplicate rows so that they can also be split across ranges.
        key_columns = col("source").cast("string"), col("doc_id").cast("long")
        serial = monotonically_increasing_id().alias("serial")
        hashed = store.put(
            "hashed", docs.select(*key_columns, leaf_digest().alias("leaf"), serial)
        )
        source_counts, metrics = store.put_measured(
            "sources",
            hashed.groupBy("source").count(),
            n_sources="count(*)",
            most_leaves="nvl(max(count), 0)",
        )
        subroot_depth = _tree_height(metrics["n_sources"])
        height = subroot_depth + _tree_height(metrics["most_leaves"])
        leaves = output_store.put(
            "leaves",
            _assign_leaf_addresses(hashed, source_counts, subroot_depth, store),
            partition_by="depth",
        )

        def get_leaves_at_depth(depth: int) -> DataFrame:
            return leaves.where(col("depth") == depth).selectExpr(
                "address", "leaf AS digest"
            )

        nodes, levels = get_leaves_at_depth(height), [
            spark.createDataFrame([], _TABLE_SCHEMAS["records"]).limit(0)
        ]
        for depth in reversed(range(height)):
            levels.append(
                store.put(f"depth-{depth}", _build_parent_nodes(nodes, depth))
            )
            nodes = (
                levels[-1].select("address", "digest").union(get_leaves_at_depth(depth))
            )
        output_store.put(
            "records",
            union_all(levels).drop("address").distinct(),
            partition_by="depth",
        )
        summary = {
            "root": nodes.agg(F.max("digest")).first()[0],
            "subroot_depth": subroot_depth,
            "height": height,
        }
    files.write_json(spark, f"{output_store.folder}/{SUMMARY_FILE}", summary)
    return Manifest.load(spark, output_store.folder)


def build_inclusion_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Return the `leaf`, `subroot` and `proof` for each requested leaf `address`, with the input row as `request`.

    A proof is ordered from leaf to root. Each segment holds the `siblings` of the node on the path, left to right, and
    that node's `position` among them. `leaf`, `subroot` and `proof` are null if the address does not exist.
    """
    spark = requests.sparkSession
    targets = requests.selectExpr("address", "struct(*) AS request")
    if not manifest.height:
        root = when(col("address") == "", lit(manifest.root).cast("string"))
        proof = when(root.isNotNull(), _empty_proof_path())
        return targets.select(
            "request", root.alias("leaf"), root.alias("subroot"), proof.alias("proof")
        )

    targets = targets.selectExpr(
        "request",
        "left(address, length(address) - 1) AS address",
        "right(address, 1) AS digit",
    )
    store = TableStore.lasting(spark, "descent")
    levels = []
    root_node = create_literal_df(
        spark,
        "address string, digest string, subroot string",
        [("", manifest.root, manifest.root)],
    )
    # Never broadcast paths: they repeat their upper segments, so they are far larger in memory than on disk.
    for depth, edges in enumerate(
        _build_routes_by_depth(targets, manifest.height, store)
    ):
        if levels:
            frontier = _descend_one_level(
                levels[-1].hint("merge").join(edges, "address"), manifest
            )
        else:
            frontier = root_node.withColumn("path", _empty_proof_path())
        records = manifest.records.where(col("depth") == depth).drop("depth")
        levels.append(
            store.put(f"depth-{depth}", frontier.hint("merge").join(records, "digest"))
        )
    resolved = _descend_one_level(
        targets.join(union_all(levels).hint("merge"), "address", "left"),
        manifest,
        "request",
    )
    return resolved.selectExpr(
        "request",
        "digest AS leaf",
        "nvl2(digest, subroot, NULL) AS subroot",
        "nvl2(digest, reverse(path), NULL) AS proof",
    )


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, without reading the manifest."""

    def hash_parent(digest: Column, segment: Column) -> Column:
        return sha2(
            concat_ws(
                "", array_insert(segment["siblings"], segment["position"] + 1, digest)
            ),
            256,
        )

    return when(leaf.isNotNull(), aggregate(proof, leaf, hash_parent))


def verify_copies(manifest: Manifest, copies: DataFrame) -> DataFrame:
    """Verify the current contents of `copies` against the root. Each row must carry its original `leaf` digest.

    Returns one row per manifest leaf and distinct copy of it, with `doc_id`, `leaf`, `subroot`, `root`, `proof`, the
    `folded_root` recomputed from the copy, and whether it matches the root (`verified`). A leaf with no copy fails
    verification.
    """
    current_digests = copies.select("leaf", leaf_digest().alias("presented")).distinct()
    proofs = build_inclusion_proofs(
        manifest,
        manifest.leaves.join(current_digests, "leaf", "left").select(
            "address", "doc_id", "presented"
        ),
    )
    folded_root = fold(col("request.presented"), col("proof"))
    root = lit(manifest.root).cast("string")
    results = proofs.select(
        "request.doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        "proof",
        folded_root.alias("folded_root"),
    )
    return results.selectExpr("*", "folded_root <=> root AS verified")


def _tree_height(n_leaves: int) -> int:
    return len(f"{n_leaves - 1:x}") if n_leaves > 1 else 0


def _empty_proof_path() -> Column:
    return array().cast("array<struct<position: int, siblings: array<string>>>")


def _assign_leaf_addresses(
    hashed: DataFrame, source_counts: DataFrame, subroot_depth: int, store: TableStore
) -> DataFrame:
    subtrees = with_cumulative_weight(
        source_counts, [], ["source"], sampled_ranges(source_counts, ["source"])
    ).selectExpr(
        "source AS name",
        f"lpad(hex(before), {subroot_depth}, '0') AS prefix",
        "if(count > 1, length(hex(count - 1)), 0) AS height",
    )
    sort_columns = ["doc_id", "leaf", "serial"]
    return (
        with_cumulative_weight(
            hashed,
            ["source"],
            sort_columns,
            sampled_ranges(hashed, ["source", *sort_columns]),
        )
        .join(
            broadcast_if_small(store.put("subtrees", subtrees.hint("rebalance"))),
            expr("source <=> name"),
        )
        .selectExpr(
            "doc_id",
            "leaf",
            "prefix || lpad(hex(before), height, '0') AS address",
            "length(address) AS depth",
        )
    )


def _build_parent_nodes(nodes: DataFrame, depth: int) -> DataFrame:
    return (
        nodes.groupBy(left("address", lit(depth)).alias("parent"))
        .agg(
            expr("sort_array(collect_list(struct(address, digest))).digest AS children")
        )
        .selectExpr(
            "parent AS address",
            "sha2(concat_ws('', children), 256) AS digest",
            "children",
        )
        .withColumn("depth", lit(depth))
    )


def _build_routes_by_depth(
    targets: DataFrame, height: int, store: TableStore
) -> list[DataFrame]:
    """Return the distinct edges into each depth on the paths to `targets`, as a parent `address` and child `digit`."""
    path_edges = (
        targets.where("address != ''")
        .select("address")
        .distinct()
        .selectExpr("address", "explode(sequence(1, length(address))) AS depth")
        .selectExpr(
            "left(address, depth - 1) AS address",
            "substr(address, depth, 1) AS digit",
            "depth",
        )
    )
    edges = store.put("turns", path_edges.distinct(), partition_by="depth")
    return [edges.where(col("depth") == depth).drop("depth") for depth in range(height)]


def _descend_one_level(
    nodes: DataFrame, manifest: Manifest, *passthrough_columns: str
) -> DataFrame:
    """Move from each node to the entry of `children` selected by `digit`, and append its siblings to the path."""
    siblings = "concat(slice(children, 1, position), slice(children, position + 2, 16))"
    return nodes.selectExpr(
        "*", "int(conv(digit, 16, 10)) AS position", "get(children, position) AS child"
    ).selectExpr(
        *passthrough_columns,
        "address || digit AS address",
        "child AS digest",
        f"if(length(address) < {manifest.subroot_depth}, child, subroot) AS subroot",
        f"array_append(path, struct(position, {siblings} AS siblings)) AS path",
    )
