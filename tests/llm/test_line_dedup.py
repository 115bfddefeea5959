import random
from collections import Counter
from itertools import compress

from acuity.llm import queries
from acuity.llm.line_dedup import (
    apply_bitmaps,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from tests.llm.corpus import (
    ASCII_LOWER,
    collect_by_id,
    documents,
    run_documents_sql,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import assert_tables_equal, records, collect_sorted_rows


def brute_force_line_dedup(texts):
    first_doc_by_key, kept_lines_by_doc = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\v\f\r").translate(ASCII_LOWER) for line in lines]
        keep_mask = [
            len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        kept_lines_by_doc.append(list(compress(lines, keep_mask)))
    return kept_lines_by_doc


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    lines = [
        "A very Common line",
        " a very common LINE\r",
        "\va very common line\f",
        "a very common line\xa0",
    ]
    lines += [
        "Élan is Common",
        "élan is common",
        "Élan IS common",
        "nine char",
        "ten chars!",
        "😀" * 9,
        "😀" * 10,
        "",
    ]
    texts = [None, "", "\n"]
    for n_lines in [*range(1, 70), 127, 128, 129, 500, 1000]:
        duplicate_rate = rng.choice([0.005, 0.5, 1])
        sampled_lines = (
            (
                rng.choice(lines)
                if rng.random() < duplicate_rate
                else f"line {rng.random()}"
            )
            for _ in range(n_lines)
        )
        texts.append("\n".join(sampled_lines))
    docs = documents(spark, texts)
    result = collect_by_id(apply_bitmaps(docs, build_keep_bitmaps(docs)))
    for doc_id, expected_lines in enumerate(brute_force_line_dedup(texts)):
        row = result[doc_id]
        assert (row["text"], row["n_lines"] - row["n_dropped"]) == (
            "\n".join(expected_lines),
            len(expected_lines),
        )


def test_bitmap_stores_only_words_with_cleared_bits(spark):
    second_doc_lines = ["x"] * 130 + ["the shared line"] + ["x"] * 200
    (bitmap,) = records(
        build_keep_bitmaps(
            documents(
                spark, ["the shared line\nthe shared line", "\n".join(second_doc_lines)]
            )
        )
    )
    assert (bitmap["doc_id"], bitmap["n_dropped"], bitmap["keep"]) == (
        1,
        1,
        [{"word": 2, "bits": ~0b100}],
    )


def test_drops_alternating_duplicate_lines_from_large_document(spark):
    docs = documents(
        spark, ["the shared line", "\n".join(["own", "the shared line"] * 100_000)]
    )
    assert collect_by_id(drop_duplicate_lines(docs))[1]["text"] == "\n".join(
        ["own"] * 100_000
    )


def test_recomputes_n_chars_only_when_text_changes(spark):
    docs = documents(spark, ["the shared line", "the shared line\nöwn"]).selectExpr(
        "*", "99L AS n_chars"
    )
    assert collect_sorted_rows(drop_duplicate_lines(docs)) == [
        (0, "the shared line", 99),
        (1, "öwn", 3),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    result = drop_duplicate_lines(docs)
    assert result.dtypes == docs.dtypes
    duplicate_text = make_edge_case_rows()[0][1]
    expected = [
        (doc_id, text, n_chars)
        for doc_id, text, _, _, n_chars in make_edge_case_rows()
        if not (doc_id == 2**63 - 1 or doc_id in (2, 3) and text == duplicate_text)
    ]
    rows = records(result)
    assert Counter(
        (row["doc_id"], row["text"], row["n_chars"]) for row in rows
    ) == Counter(expected)
    assert {(row["keep"], row["row"], row["a.b"]) for row in rows} == {("mine",) * 3}
    assert not records(drop_duplicate_lines(make_empty_documents(spark)))


def test_query_matches_reference_sql(spark, tables):
    assert_tables_equal(
        queries.deduplicated_lines(spark, tables),
        run_documents_sql(tables, queries.DEDUPLICATED_LINES_SQL),
    )
