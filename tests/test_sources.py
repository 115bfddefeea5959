"""Tests for CSV I/O, ingestion and the shared scratch directory. The fuzzed texts are synthetic."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from acuity.errors import DataError
from acuity.plans.ingest import CorpusFiles, ingest_corpus
from acuity.sources import files
from acuity.sources.csv import read_csv, write_csv
from acuity.sources.scratch import scratch, get_scratch_root
from acuity.sources.tables import write_table
from tests.support import make_df, collect_sorted_rows

SCHEMA = "text string, id int, score double"


def make_fuzzed_rows():
    rng = random.Random(0)
    alphabet = [*"\"\\,\n\r \t#'aé📎\x00\x01\x1f\x85\ufeff", "\r\n", "NA"]
    texts = ("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000))
    return [
        (text, i, rng.random() * 10.0 ** (i % 40 - 20)) for i, text in enumerate(texts)
    ]


def test_csv_round_trip_preserves_values_after_overwrite(spark, tmp_path):
    df = make_df(spark, SCHEMA, make_fuzzed_rows())
    for _ in range(2):
        write_csv(df, f"{tmp_path}/rows.csv")
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/rows.csv", SCHEMA)
    ) == collect_sorted_rows(df)


def test_written_csv_is_readable_by_stdlib_parser(spark, tmp_path):
    write_csv(make_df(spark, SCHEMA, make_fuzzed_rows()), f"{tmp_path}/rows.csv")
    parsed_rows = []
    for part_path in tmp_path.glob("rows.csv/*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            parsed_rows += [
                (row["text"], int(row["id"]), float(row["score"]))
                for row in csv.DictReader(csv_file)
            ]
    assert sorted(parsed_rows) == sorted(make_fuzzed_rows())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_csv_from_stdlib_writer(spark, tmp_path, line_end):
    with open(tmp_path / "rows.csv", "w", newline="", encoding="utf-8") as csv_file:
        writer = csv.writer(
            csv_file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
        )
        writer.writerows(
            [("id", "note", "text"), (1, "x", 'a "b",\nc\\'), (2, "", "NA")]
        )
    df = read_csv(spark, f"{tmp_path}/rows.csv", SCHEMA, required=["text"])
    assert df.dtypes == [("id", "int"), ("note", "string"), ("text", "string")]
    assert collect_sorted_rows(df) == [(1, "x", 'a "b",\nc\\'), (2, None, "NA")]


def test_read_csv_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("text,id,score\na,one,1\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, f"{tmp_path}/rows.csv", SCHEMA).collect()


def test_ingest_requires_all_files_and_columns_except_row_id(spark, tmp_path):
    def ingest():
        sources = CorpusFiles(
            {"train": f"{tmp_path}/train.csv"}, f"{tmp_path}/labels.csv"
        )
        return ingest_corpus(spark, sources, f"{tmp_path}/corpus")

    (tmp_path / "train.csv").write_text(
        "condition_label,medical_abstract\n1,first\n9,second\n"
    )
    with pytest.raises(FileNotFoundError, match="labels.csv"):
        ingest()
    (tmp_path / "labels.csv").write_text("condition_label,name\n1,one\n")
    with pytest.raises(DataError, match="condition_name"):
        ingest()
    (tmp_path / "labels.csv").write_text("condition_label,condition_name\n1,one\n")
    ingest()
    assert collect_sorted_rows(ingest()) == [
        ("train", 1, "one", "first"),
        ("train", 9, None, "second"),
    ]


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_write_does_not_overwrite_non_table_paths(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(existing_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_only_committed_folders_are_listed_and_numbers_are_not_reused(spark, tmp_path):
    assert files.list_committed_folders(spark, f"{tmp_path}/absent") == []
    files.commit(spark, f"{tmp_path}/000001")
    files.write_json(spark, f"{tmp_path}/000002/report.json", {"level": "atenção"})
    assert files.list_committed_folders(spark, str(tmp_path)) == ["000001"]
    assert files.next_numbered_folder(spark, str(tmp_path)) == "000003"
    assert "atenção" in (tmp_path / "000002/report.json").read_text("utf-8")


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_folder(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    (root / "other-work").touch()
    with scratch(spark, "test") as folder:
        assert Path(folder).parent == root
        spark.range(1).write.parquet(f"{folder}/table")
    assert not Path(folder).exists()
    assert (root / "other-work").exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
