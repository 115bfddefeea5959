import pytest
from pyspark.sql.functions import col, expr, lit

from acuity.llm.manifest import (
    Manifest,
    build_manifest,
    fold,
    leaf_digest,
    build_inclusion_proofs,
    verify_copies,
)
from tests.llm.corpus import (
    EDGE_CASE_SCHEMA,
    collect_by_id,
    make_empty_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.plain_merkle import digest, build_reference_proofs
from tests.support import make_df, records, work_done


def corpus(spark, counts_by_source):
    """Build a corpus with the given document count per source and IDs interleaved across sources."""
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    rows = [
        (i * 7919 % 10_007 - 5000, f"Text é {i}", "en", source, i)
        for i, source in enumerate(sources)
    ]
    return make_df(spark, EDGE_CASE_SCHEMA, rows).repartition(3)


def assert_matches_reference_tree(docs):
    actual = records(
        verify_copies(build_manifest(docs), docs.withColumn("leaf", leaf_digest()))
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            **proof,
            "folded_root": proof["root"],
            "verified": True,
        }
        for row, proof in build_reference_proofs(records(docs))
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@pytest.mark.parametrize(
    "sizes",
    [
        {"one": 1},
        {"one": 17},
        {"a": 1, "b": 1},
        {None: 2, "": 1, "hot": 513, "full": 256, "￿": 16, "😀": 17, "Z": 3}
        | dict.fromkeys("abcdefghij", 1),
    ],
    ids=["lone-leaf", "lone-source", "lone-leaves", "mixed"],
)
def test_proofs_match_reference_merkle_tree(spark, sizes):
    assert_matches_reference_tree(corpus(spark, sizes))


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_matches_reference_tree(
        make_edge_case_documents(spark).selectExpr(
            "*", "1 AS leaf", "2 AS address", "3 AS serial", "4 AS count"
        )
    )
    empty_manifest = build_manifest(make_empty_documents(spark))
    assert empty_manifest.root is None and not records(
        verify_copies(
            empty_manifest, make_empty_documents(spark).withColumn("leaf", lit(""))
        )
    )


def test_deduplicates_identical_subtrees_and_returns_one_proof_per_row(spark):
    docs = make_df(
        spark, EDGE_CASE_SCHEMA, [(1, "same", "en", "web", 4)] * 520
    ).repartition(3)
    manifest_records = records(build_manifest(docs).records)
    assert len(manifest_records) == 5 and all(
        record["digest"] == digest(*record["children"]) for record in manifest_records
    )
    assert_matches_reference_tree(docs)


def test_loaded_manifest_proves_inclusion_and_detects_modified_and_missing_rows(
    spark, tmp_path
):
    docs = corpus(spark, {"a": 40, "b": 3})
    root = build_manifest(docs, f"{tmp_path}/manifest").root
    manifest = Manifest.load(spark, f"{tmp_path}/manifest")

    addresses = ["027", "027", "12", "028", "13", "5", "0000", "", None]
    proofs = build_inclusion_proofs(
        manifest,
        with_conflicting_columns(make_df(spark, "address string", zip(addresses))),
    )
    roots = proofs.select("request.address", fold(col("leaf"), col("proof"))).collect()
    assert len(roots) == len(addresses) and dict(roots) == dict.fromkeys(addresses) | {
        "027": root,
        "12": root,
    }

    # Modify one row and drop another so that both fail verification.
    tampered_df = docs.withColumn("leaf", leaf_digest()).withColumn(
        "lang", expr("if(n_chars = 5, NULL, lang)")
    )
    results = collect_by_id(verify_copies(manifest, tampered_df.where("n_chars != 41")))
    failed = {
        row["n_chars"]
        for row in records(docs)
        if not results[row["doc_id"]]["verified"]
    }
    assert failed == {5, 41}


def test_no_text_is_shuffled(spark):
    text_expr = (
        "array_join(transform(sequence(1, 600), i -> md5(string(1000 * id + i))), ' ')"
    )
    docs = spark.range(300).selectExpr(
        "id AS doc_id",
        "'web' AS source",
        "'en' AS lang",
        "0 n_chars",
        f"{text_expr} text",
    )
    with work_done(spark) as metrics:
        verify_copies(
            build_manifest(docs), docs.withColumn("leaf", leaf_digest())
        ).collect()
    assert metrics["bytes_shuffled"] < 300 * 1000
