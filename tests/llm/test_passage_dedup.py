import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from acuity.llm import queries
from acuity.llm.passage_dedup import remove_duplicate_passages
from acuity.llm.suffixes import SparseSuffixIndex
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_executed_plan,
    make_group_size_guard,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import make_df, records


def brute_force_passage_dedup(texts, min_words):
    doc_ids_by_ngram, ngrams = defaultdict(set), {}
    for doc_id, text in texts.items():
        words = split_words(text)
        ngrams[doc_id] = [
            " ".join(words[i : i + min_words])
            for i in range(len(words) - min_words + 1)
        ]
        for ngram in ngrams[doc_id]:
            doc_ids_by_ngram[ngram].add(doc_id)
    for doc_id, text in texts.items():
        repeated, removed = set(), set()
        for start, ngram in enumerate(ngrams[doc_id]):
            if len(doc_ids_by_ngram[ngram]) > 1:
                repeated.update(range(start, start + min_words))
            if min(doc_ids_by_ngram[ngram]) < doc_id:
                removed.update(range(start, start + min_words))
        words = enumerate(re.finditer(r"[^\x20\x09-\x0D]+", text))
        runs = [
            list(run)
            for is_removed, run in groupby(words, lambda word: word[0] in removed)
            if is_removed
        ]
        spans = [{"start": run[0][1].start(), "end": run[-1][1].end()} for run in runs]
        for span in reversed(spans):
            text = text[: span["start"]] + text[span["end"] :]
        counts = {"n_repeated_words": len(repeated), "n_removed_words": len(removed)}
        yield doc_id, {"doc_id": doc_id, **counts, "removed_spans": spans, "text": text}


@pytest.mark.parametrize("shard_size", [3, 1000])
def test_overlapping_duplicates_match_brute_force(spark, shard_size):
    rng = random.Random(0)
    texts = {
        i: "".join(rng.choices(["a ", "é\n", "é  "], [2, 1, 1], k=rng.randint(0, 70)))
        for i in range(80)
    }
    assert collect_by_id(
        remove_duplicate_passages(documents(spark, texts), 13, shard_size)
    ) == dict(brute_force_passage_dedup(texts, 13))


def test_handles_skew_and_min_words_boundary_with_one_text_shuffle(spark):
    hot_passage = generate_text("hot", 80)
    at_threshold = generate_text("fifty", 50)
    below_threshold = generate_text("short", 49)
    passages = [hot_passage] * 60 + [
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
        "ho " * 300,
        "ho " * 51,
        f"{generate_text('own', 60)} " * 2,
    ]
    texts = {
        i: f"{generate_text(i, i % 7)} before{i} {passage} after{i}"
        for i, passage in enumerate(passages)
    }
    result = remove_duplicate_passages(documents(spark, texts), shard_size=10)
    assert collect_by_id(result) == dict(brute_force_passage_dedup(texts, 50))
    assert re.search(r"ReusedExchange \[doc_id.*text", get_executed_plan(result))


def test_duplicate_rows_are_compared_once_and_passage_is_removed_from_each(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "acuity.llm.passage_dedup.whole_groups", make_group_size_guard(2)
    )
    passage = generate_text("shared", 80)
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(0, passage), *[(1, f"own {passage}")] * 200],
    ).repartition(3)
    actual = Counter(
        (row["doc_id"], row["text"])
        for row in records(remove_duplicate_passages(docs, shard_size=10))
    )
    assert actual == {(0, passage): 1, (1, "own "): 200}


def test_suffix_index_stays_sparse_even_for_periodic_text():
    batch = pa.record_batch(
        {
            "doc_id": [0, 1],
            "variant": [0, 0],
            "text": [generate_text(0, 20_000), "ha " * 20_000],
        }
    )
    anchor_counts = Counter(SparseSuffixIndex(50).anchors(batch)["doc_id"].to_pylist())
    assert anchor_counts[0] < 20_000 / 14 and anchor_counts[1] == 1


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = records(remove_duplicate_passages(make_edge_case_documents(spark)))
    removed = Counter(
        (row["doc_id"], row["n_removed_words"], row["text"])
        for row in rows
        if row["n_removed_words"]
    )
    assert len(rows) == 14 and removed == {
        (2, 70, ""): 2,
        (3, 70, ""): 1,
        (2**63 - 1, 60_000, ""): 1,
    }
    assert not records(remove_duplicate_passages(make_empty_documents(spark)))


def test_query_matches_brute_force(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    }
    assert collect_by_id(queries.deduplicated_passages(spark, small_tables)) == dict(
        brute_force_passage_dedup(texts, 50)
    )
