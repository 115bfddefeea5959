"""Read and write user-specified paths: CSV if the path ends in `.csv`, and Parquet otherwise."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from acuity.sources.csv import read_csv, write_csv
from acuity.sources.files import require_path
from acuity.sources.tables import SCHEMAS, require_columns, write_table


def is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def read_input(
    spark: SparkSession, path: str, schema: str, required: Iterable[str] | None = None
) -> DataFrame:
    """Read a table and validate that it has the `required` columns, which default to all columns in `schema`."""
    if is_csv(path):
        return read_csv(spark, path, schema, required)
    require_path(spark, path, "input")
    df = spark.read.parquet(path)
    require_columns(
        df.columns,
        StructType.fromDDL(schema).names if required is None else required,
        path,
    )
    return df


def read_labeled(spark: SparkSession, path: str, required: Iterable[str]) -> DataFrame:
    """Read a labelled table. CSV input gets a file order column as a fallback for a missing `row_id`."""
    if is_csv(path):
        return read_csv(
            spark, path, SCHEMAS["labeled_abstracts"], required, ordered=True
        )
    return read_input(spark, path, SCHEMAS["labeled_abstracts"], required)


def write_output(
    df: DataFrame, path: str, partition_by: str | None = None, replace: bool = True
) -> DataFrame:
    """Write a table, overwriting by default, and return a DataFrame that reads it back."""
    return (write_csv if is_csv(path) else write_table)(df, path, partition_by, replace)


def compute_listing_digest(spark: SparkSession, path: str) -> str:
    """Compute a digest that changes when a file under `path` is added, removed or rewritten. No file is opened."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    n_files, digest = listing_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{n_files}:{digest}"
