import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acuity.llm import queries, set_sketch
from acuity.llm.arrays import sizes_to_offsets
from acuity.llm.components import connected_components
from acuity.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from acuity.llm.near_links import JaccardSimilarity, links_in_tiles
from acuity.llm.storage import TableStore
from acuity.llm.words import WordSpans, shingle_sets
from tests.llm.corpus import (
    ASCII_LOWER,
    collect_by_id,
    documents,
    run_documents_sql,
    replace_random_words,
    make_group_size_guard,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_tables_equal, make_df, records


def make_shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def build_sketches(sets, n_registers=252):
    return set_sketch.sketch(
        np.concatenate(sets),
        sizes_to_offsets([len(elements) for elements in sets]),
        n_registers,
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab\0é \n\v ", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, bounds = shingle_sets(WordSpans(pa.array(texts, pa.string())), width)
    hashed = [set(hashes[start:end]) for start, end in pairwise(bounds)]
    exact = [make_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


def test_sketches_are_mergeable_and_batch_independent():
    elements = np.random.default_rng(0).integers(2**63, size=5000).view(np.uint64)
    small, large, union, empty = build_sketches(
        [elements[:3], elements[3:], elements, elements[:0]]
    )
    assert (np.maximum(small, large) == union).all() and not empty.any()
    assert (build_sketches([elements[:3]])[0] == small).all()


@pytest.mark.parametrize(
    ("shared", "only_first", "only_second"), [(170, 15, 15), (17, 0, 3), (100, 50, 50)]
)
def test_joint_estimate_is_accurate_and_filters_without_false_negatives(
    shared, only_first, only_second
):
    size = shared + only_first + only_second
    unions = np.random.default_rng(1).integers(2**63, size=(1000, size)).view(np.uint64)
    first = build_sketches(unions[:, : size - only_second])
    second = build_sketches(unions[:, only_first:])
    likelihood = set_sketch.JointLikelihood(
        first, second, np.array(size - only_second), np.array(size - only_first)
    )
    assert likelihood.estimate().mean() == pytest.approx(shared / size, abs=0.01)
    assert likelihood.estimate().std() <= 1.01 * (first == second).mean(axis=1).std()
    assert (likelihood.allows(0.85, 1e-6) == (shared / size >= 0.85)).all()


@pytest.mark.parametrize("similarity", [0.05, 0.5, 0.8, 0.85, 1.0])
def test_lsh_bands_bound_false_negative_rate(similarity):
    n_bands, width = set_sketch.choose_lsh_bands(similarity, 1e-6)
    assert (1 - similarity**width) ** n_bands <= 1e-6


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [*pairwise(range(200)), *pairwise(rng.sample(range(1000, 1300), 300))]
    edges += [(2500, leaf) for leaf in range(2000, 2500)] + [
        tuple(rng.sample(range(-400, 0), 2)) for _ in range(250)
    ]
    with TableStore.temporary(spark, "test") as store:
        actual = collect_by_id(
            connected_components(
                make_df(spark, "node bigint, other bigint", edges), len(edges), store
            ),
            "node",
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: row["component"] for node, row in actual.items()} == {
        k: v for k, v in expected.items() if k != v
    }


def test_skewed_buckets_and_borderline_pairs_match_brute_force(spark):
    base = generate_text("base", 120)
    passage = generate_text("passage", 100)
    chain = generate_text("chain", 400).split()
    # The first document is the representative of many buckets holding the variants that follow, but matches none of them.
    texts = [
        replace_random_words(base, 0, 5),
        *(replace_random_words(base, seed, 1 + seed % 3) for seed in range(1, 90)),
    ]
    texts += [f"{passage} {generate_text(seed, 5 + seed % 40)}" for seed in range(80)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    threshold_words = generate_text("threshold", 102).split()
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:87]),
        " ".join(threshold_words[16:]),
    ]
    texts += [
        "One Two",
        "one\ttwo",
        "É",
        "é",
        "",
        None,
        " ",
        texts[5],
        texts[5].translate({ord("t"): "T"}),
    ]
    random.Random(0).shuffle(tail := texts[1:])
    texts[1:] = tail

    shingles = [make_shingles((text or "").translate(ASCII_LOWER), 3) for text in texts]
    pairs = combinations(enumerate(shingles), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 85 * len(a | b)
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    actual = collect_by_id(
        find_near_duplicate_groups(
            documents(spark, texts), JaccardSimilarity(3, 85), block_size=8
        )
    )
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected
    assert all(
        (row["n_shingles"], row["kept"]) == (len(shingles[i]), expected[i] == i)
        for i, row in actual.items()
    )


def test_duplicate_rows_do_not_inflate_tile_size(spark, monkeypatch):
    monkeypatch.setattr("acuity.llm.near_links.whole_groups", make_group_size_guard(3))
    texts = [
        replace_random_words(generate_text("base", 200), seed, 1) for seed in range(3)
    ] + [generate_text("other", 200)]
    docs = make_df(
        spark, "doc_id bigint, text string", [*enumerate(texts)] * 50
    ).repartition(3)
    assert sorted(row["doc_id"] for row in records(drop_near_duplicates(docs))) == [
        0,
        3,
    ]


def test_large_cluster_representative_has_bounded_tile_assignments_per_task(
    spark, monkeypatch
):
    base = generate_text("base", 150)
    max_assignment_counts = []

    def spy_links_in_tiles(assignments_df, profiles, similarity):
        max_assignment_counts.append(
            assignments_df.where("doc_id = 0")
            .groupBy("copy")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return links_in_tiles(assignments_df, profiles, similarity)

    monkeypatch.setattr("acuity.llm.near_dedup.links_in_tiles", spy_links_in_tiles)
    monkeypatch.setattr(
        "acuity.llm.near_links.whole_groups", make_group_size_guard(150)
    )
    texts = [
        base,
        *(replace_random_words(base, seed, 1) for seed in range(3000)),
        generate_text("other", 150),
    ]
    base_shingles, *other_shingles = (make_shingles(text, 5) for text in texts)
    expected = [
        0,
        *(
            (
                0
                if 5 * len(base_shingles & shingles)
                >= 4 * len(base_shingles | shingles)
                else i
            )
            for i, shingles in enumerate(other_shingles, 1)
        ),
    ]
    actual = collect_by_id(
        find_near_duplicate_groups(documents(spark, texts), block_size=100)
    )
    assert [actual[i]["component_id"] for i in range(len(texts))] == expected and max(
        max_assignment_counts
    ) <= 6


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    id_counts = Counter(row["doc_id"] for row in records(result))
    assert id_counts.pop(3, 0) <= 1
    assert id_counts == Counter([None, None, -(2**63), 1, 4, 5, 6, 7, 8])
    assert not records(drop_near_duplicates(make_empty_documents(spark)))


def test_query_matches_reference_sql(spark, tables):
    assert_tables_equal(
        queries.near_duplicate_groups(spark, tables),
        run_documents_sql(tables, queries.NEAR_DUPLICATE_GROUPS_SQL),
    )
