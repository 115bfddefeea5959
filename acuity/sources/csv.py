"""Read and write UTF-8 CSV with a header and standard quoting: quotes are doubled and multiline values are quoted."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, monotonically_increasing_id, struct
from pyspark.sql.types import StringType, StructField, StructType

from acuity.sources.csv_blocks import split_csv_records
from acuity.sources.files import require_path, require_replaceable, size_in_bytes
from acuity.sources.tables import require_columns

# Spark's defaults escape with backslashes, trim values on write and drop NUL characters inside quotes.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is cheapest to read in a single task, so cap the size of output files.
ROWS_PER_FILE = 200_000

# Splitting costs about `DIVIDING_COST` times as much as a plain read, so it only pays off for a large file that
# exceeds the average input per core by that factor.
MIN_DIVIDED_BYTES = 256 * 1024**2
DIVIDING_COST = 3

FILE_ORDER = "file_order"


def write_csv(
    rows: DataFrame, path: str, partition_by: str | None = None, replace: bool = True
) -> DataFrame:
    """Write a CSV dataset, overwriting by default, and return a DataFrame that reads it back.

    Null and NaN are written as empty fields.
    """
    require_replaceable(rows.sparkSession, path)
    columns = (
        f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
        for name, dtype in rows.dtypes
    )
    writer = rows.selectExpr(*columns).write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.save(
        path,
        "csv",
        "overwrite" if replace else "errorifexists",
        partition_by,
        **DIALECT,
    )
    return _scan_multiline(rows.sparkSession, path, rows.schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    required: Iterable[str] | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Read a CSV file or dataset with the types declared in `schema`.

    Columns are matched by header name, in any order, and undeclared columns are kept as strings. The read fails if the
    path or a required column (by default every declared one) is missing, or a value cannot be parsed as its type.
    Only empty fields are null: values such as `NA` remain strings. `ordered` adds a `FILE_ORDER` column that sorts by
    file name, then record position. Large files are split across tasks (see `csv_blocks`), with the same result.
    """
    require_path(spark, path, "CSV input")
    declared_types = {
        column.name: column.dataType for column in StructType.fromDDL(schema)
    }
    header = spark.read.csv(path, multiLine=True, **DIALECT).columns
    require_columns(header, declared_types if required is None else required, path)
    read_schema = StructType(
        [StructField(name, declared_types.get(name, StringType())) for name in header]
    )
    if (
        _has_oversized_file(spark, path)
        and (df := _scan_in_blocks(spark, path, read_schema)) is not None
    ):
        return df if ordered else df.select(*(f"`{name}`" for name in header))
    df = _scan_multiline(spark, path, read_schema)
    # Each file is read by a single task here, so the IDs increase in record order within a file.
    sort_key = struct(
        df.metadataColumn("_metadata").file_path,
        monotonically_increasing_id().alias("position"),
    )
    return df.withColumn(FILE_ORDER, sort_key) if ordered else df


def _has_oversized_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file is large enough to cause significant skew if read by a single task."""
    total_bytes = size_in_bytes(spark, path)
    if total_bytes <= MIN_DIVIDED_BYTES:
        return False
    max_bytes = max(
        MIN_DIVIDED_BYTES,
        DIVIDING_COST * total_bytes // spark.sparkContext.defaultParallelism,
    )
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .select("length")
        .where(f"length > {max_bytes}")
        .isEmpty()
    )


def _scan_in_blocks(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | None:
    """Read CSV blocks in parallel and add `FILE_ORDER`. Return None if the files are not splittable."""
    records_df = split_csv_records(spark.read.text(path, lineSep="\n"))
    if records_df is None:
        return None
    partition_names = records_df.schema["file"].dataType.names[1:]
    data_schema = StructType(
        [column for column in schema if column.name not in partition_names]
    )
    options = {name: str(value) for name, value in DIALECT.items()} | {
        "mode": "FAILFAST"
    }
    parsed_df = records_df.withColumn(
        "parsed", from_csv("record", data_schema.toDDL(), options)
    )
    partition_columns = (
        col("file")[name].cast(schema[name].dataType).alias(name)
        for name in partition_names
    )
    return parsed_df.select(
        "parsed.*",
        *partition_columns,
        struct("file.file_path", "position").alias(FILE_ORDER),
    )


def _scan_multiline(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST", **DIALECT
    )
