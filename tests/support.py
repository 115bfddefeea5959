"""Test helpers for building small inputs and comparing results."""

import datetime
import json
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acuity.models.teacher import Teacher, build_lexicon_teacher
from acuity.sources.tables import SCHEMAS

START = datetime.datetime(2025, 3, 3, tzinfo=datetime.UTC)


def at(seconds):
    """Return the timestamp `seconds` after `START` (midnight UTC)."""
    return START + datetime.timedelta(seconds=seconds)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. `schema` is DDL or an input table name; missing values become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def records(result):
    """Collect the rows as a list of dicts."""
    return to_normalized_table(result).to_pylist()


class TeacherSpy:
    """Lexicon teacher spy that logs every model load and batch to `folder`, and optionally raises on the text `fail_on`."""

    def __init__(self, folder, fail_on=None):
        self.folder = Path(folder)
        self.folder.mkdir()
        log_dir = str(folder)
        delegate = build_lexicon_teacher({"severe": 20, "mild": -20})

        def load_model(max_length):
            log_path = Path(log_dir, uuid.uuid4().hex)
            score = delegate.load_model(max_length)
            log_path.touch()

            def log_and_score(texts):
                if fail_on in texts:
                    raise RuntimeError("the teacher broke down")
                with log_path.open("a") as log_file:
                    print(json.dumps(texts), file=log_file)
                return score(texts)

            return log_and_score

        self.teacher = Teacher(delegate.name, load_model)

    def n_loads(self):
        return len(list(self.folder.iterdir()))

    def batches(self):
        return [
            json.loads(line)
            for path in self.folder.iterdir()
            for line in path.read_text().splitlines()
        ]

    def texts(self):
        return sorted(text for batch in self.batches() for text in batch)


def snapshot_mtimes(folder):
    """Map every file under `folder` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def work_done(spark):
    """Sum `rows_read` (from files and caches) and `bytes_shuffled` over all Spark stages that run in the block."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        store = context.statusStore()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return store.stageList(None, False, False, no_quantiles, None).iterator()

    previous_stages = iter_stages_newest_first()
    last_stage_id = (
        previous_stages.next().stageId() if previous_stages.hasNext() else -1
    )
    metrics = Counter()
    yield metrics
    stages = iter_stages_newest_first()
    while stages.hasNext() and (stage := stages.next()).stageId() > last_stage_id:
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )


def run_sql(tables_dir, statement):
    """Run a DuckDB statement against the Parquet tables in `tables_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def to_normalized_table(result):
    """Convert a DataFrame or Arrow table to Arrow with timezone-naive UTC timestamps and `large_string` cast to `string`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize_type(data_type):
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return pa.string() if pa.types.is_large_string(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def collect_sorted_rows(result):
    """Collect the rows as tuples, sorted by a key that tolerates floating-point error."""

    def sort_key(row):
        non_float_keys = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_float_keys), [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    table = to_normalized_table(result)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_tables_equal(actual, expected):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = to_normalized_table(actual)
    expected = to_normalized_table(expected)
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
