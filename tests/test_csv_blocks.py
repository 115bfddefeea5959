"""Test that a CSV read split across tasks matches a single-task read. The garbled texts are synthetic test data."""

import csv
import random

import pytest

from acuity.sources import csv as source
from acuity.sources import csv_blocks
from acuity.sources.csv import FILE_ORDER, read_csv

SCHEMA = "id int, text string, score double"


@pytest.fixture
def read_both_ways(spark, monkeypatch):
    """Provide a helper that asserts split and unsplit reads match in order and counts non-empty split partitions."""

    def compare_reads(path, block_bytes):
        unsplit_df = read_csv(spark, str(path), SCHEMA, ordered=True)
        expected = unsplit_df.orderBy(FILE_ORDER).drop(FILE_ORDER).collect()
        monkeypatch.setattr(source, "MIN_DIVIDED_BYTES", 0)
        spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
        split_df = read_csv(spark, str(path), SCHEMA, ordered=True)
        rows = sorted(
            split_df.selectExpr("*", "spark_partition_id()").collect(),
            key=lambda row: row[FILE_ORDER],
        )
        assert split_df.dtypes == unsplit_df.dtypes and [row[:-2] for row in rows] == [
            *map(tuple, expected)
        ]
        return len({row[-1] for row in rows})

    yield compare_reads
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write(path, texts, line_end="\n", encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as csv_file:
        rows = [
            ("id", "text", "score"),
            *((i, text, i / 4) for i, text in enumerate(texts)),
        ]
        csv.writer(csv_file, lineterminator=line_end).writerows(rows)


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_parses_records_across_block_and_batch_boundaries(
    read_both_ways, tmp_path, line_end, encoding
):
    rng, fragments = random.Random(0), [
        *'"\\,\n\n \t#aé📎',
        "\r\n",
        '\n7,"looks like a record",1.5\n',
        "NA",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)]
    texts[1000] = "spans several blocks\n" * 1500
    write(tmp_path / "rows.csv", texts, line_end, encoding)
    assert read_both_ways(tmp_path / "rows.csv", 9000) > 10


def test_handles_partition_directories_blank_lines_and_missing_trailing_newline(
    read_both_ways, tmp_path
):
    write(tmp_path / "rows.csv/split=train/a.csv", ["two\nlines", "one"] * 300)
    (tmp_path / "rows.csv/split=train/b.csv").write_text("id,text,score\n")
    (tmp_path / "rows.csv/split=test").mkdir()
    (tmp_path / "rows.csv/split=test/a.csv").write_text(
        'id,text,score\n\n1,"x\n\ny",\n\n2,,2'
    )
    assert read_both_ways(tmp_path / "rows.csv", 2000) > 4


def test_unescaped_quote_falls_back_to_single_task(read_both_ways, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "id,text,score\n" + '1,a 5" pipe,1\n2,"b\nc",2\n' * 100
    )
    assert read_both_ways(tmp_path / "rows.csv", 1000) == 1


def test_oversized_record_falls_back_to_single_task(
    read_both_ways, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_blocks, "MAX_LOOSE_BYTES", 100)
    write(tmp_path / "rows.csv", ["short", "long\n" * 500, "short"])
    assert read_both_ways(tmp_path / "rows.csv", 1000) == 1


def test_split_read_fails_on_type_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source, "MIN_DIVIDED_BYTES", 0)
    (tmp_path / "rows.csv").write_text("id,text,score\none,a,1\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, f"{tmp_path}/rows.csv", SCHEMA).collect()
