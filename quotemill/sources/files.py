"""Explicit-schema readers for tables stored as ``<name>.parquet``, either a single file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.schemas import SCHEMAS, Schema, to_ddl
from quotemill.sources.storage import Storage


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in an input folder."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid reading Parquet footers for schema inference."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream, oldest first, with at most ``files_per_batch`` in each micro-batch."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, name)
    if Storage(spark, path).is_file(path):
        # The streaming file source only accepts folders and globs, so match a single file with a glob.
        path = table_path(folder, f"{{{name}}}")
    return reader.parquet(path)


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins against it are optimized away."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")
