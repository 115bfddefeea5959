from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from acuity.llm.arrays import BATCH_BYTES_SETTING, SLICE_BYTES, use_small_batches
from acuity.llm.queries import BYTE_BPE_FILE
from acuity.llm.tokens import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_SCHEMA,
    documents,
    replace_random_words,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, records


@pytest.fixture(autouse=True)
def default_batch_size_afterwards(spark):
    yield
    spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a function that runs the pipeline on the given rows and decodes each document's packed token IDs."""

    def run_pipeline(docs, labels):
        with_conflicting_columns(make_df(spark, EDGE_CASE_SCHEMA, docs)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        ids_by_doc = defaultdict(list)
        tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_BPE_FILE))
        for row in sorted(
            records(corpus_pipeline.run(spark, str(tmp_path))),
            key=lambda row: row["piece"],
        ):
            ids_by_doc[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
        return {
            doc_id: tokenizer.decode(token_ids[:-1])
            for doc_id, token_ids in ids_by_doc.items()
        }

    return run_pipeline


def test_applies_all_stages_and_preserves_clean_documents(spark, run_on):
    # The low-quality documents are deliberately corrupted, and the password is fake.
    clean = {100 + i: generate_text(i, 200) for i in range(40)}
    low_quality = {
        200 + i: generate_text(f"junk{i}", 200).replace(" ", "### ") for i in range(20)
    }
    duplicates = {
        300: f"{clean[100]}\n{generate_text('own', 90)}",
        301: replace_random_words(clean[101], 0, 2),
    }
    lines = [generate_text(f"line{i}", 25) for i in range(20)]
    clean[150] = "\n".join(lines)
    duplicates[303] = "\n".join(
        replace_random_words(line, i, 1) if i % 4 == 0 else line
        for i, line in enumerate(lines)
    )
    texts = (
        clean
        | low_quality
        | duplicates
        | {302: f"{generate_text('leak', 200)} password=Zk3vQ9xLm2Rt7WpY"}
    )
    docs = [
        (doc_id, text, "en", f"source{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in clean))
        for doc_id in [*clean, *low_quality]
        if doc_id % 4
    ]

    spark.conf.set(BATCH_BYTES_SETTING, "32m")
    actual = run_on(docs + make_edge_case_rows(), labels)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
    expected = clean | {
        300: generate_text("own", 90),
        302: f"{generate_text('leak', 200)} password=[SECRET]",
    }
    assert {
        doc_id: text for doc_id, text in actual.items() if doc_id in texts
    } == expected
    assert (
        actual[1] == make_edge_case_rows()[0][1]
        and actual[7] == make_edge_case_rows()[9][1]
        and 4 not in actual
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_by_quality, [4, 5, 6, None]),
        (corpus_pipeline.drop_shared_lines, [2, 2, 2**63 - 1]),
        (corpus_pipeline.drop_near_duplicates, [2, 2, 2**63 - 1]),
        (corpus_pipeline.redact_secrets, []),
        (corpus_pipeline.pack_sequences, []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, dropped
):
    # The stored documents duplicate each other, but are unrelated to the input rows with the same IDs.
    documents(spark, {1: generate_text(0, 50), 8: generate_text(0, 50)}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = make_edge_case_documents(spark).where("doc_id IS DISTINCT FROM 3")
    result = stage(spark, docs, str(tmp_path))
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.pack_sequences
    input_counts, output_counts = (
        Counter(row["doc_id"] for row in records(df) if not row.get("piece"))
        for df in (docs, result)
    )
    assert output_counts + Counter(dropped) == input_counts


def test_small_batches_limit_arrow_batch_size_without_losing_rows(spark):
    use_small_batches(spark)
    texts = spark.range(0, 400, 1, 1).selectExpr("lpad(id, 20000, 'x') AS text")
    batch_sizes_df = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    batch_sizes = [row["n"] for row in records(batch_sizes_df)]
    assert sum(batch_sizes) == 400 and (max(batch_sizes) - 1) * 20_000 <= SLICE_BYTES


def test_handles_empty_input(run_on):
    assert run_on([], []) == {}
