"""Readers for inputs other than typed Parquet: database exports and API responses saved as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.schemas import SCHEMAS

# CSV dialect of database exports: a header row, doubled quotes, multiline quoted fields, and unquoted empty fields for
# null. Overriding nullValue prevents quoted empty strings from also being read as null.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
}


def read_export(
    spark: SparkSession,
    table: str,
    path: str | None,
    source_format: str = "csv",
    **options: str,
) -> DataFrame:
    """Read an export of ``table`` from any Spark data source, such as ``csv``, ``json``, ``orc`` or ``jdbc``.

    Columns are matched by name and cast to the table's types. Extra columns are dropped, and columns missing from
    the export are not added.
    """
    defaults = {"csv": _CSV_OPTIONS, "json": {"primitivesAsString": "true"}}.get(
        source_format, {}
    )
    df = (
        spark.read.format(source_format)
        .options(**{"mode": "FAILFAST", **defaults, **options})
        .load(path)
    )
    common_fields = {
        name: data_type
        for name, data_type in SCHEMAS[table].items()
        if name in df.columns
    }
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in common_fields.items()
        )
    )


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``<ticker>.json`` response files under ``folder`` into the ``quote_payloads`` schema.

    The file modification time is used as the fetch time. The payload ID is a hash of that time and the file path, so
    rereading a file produces exact duplicates.
    """
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    mtime_col = "_metadata.file_modification_time"
    return files_df.selectExpr(
        f"xxhash64(_metadata.file_path, {mtime_col}) AS payload_id",
        "regexp_replace(url_decode(replace(_metadata.file_name, '+', '%2B')), '[.]json$', '') AS ticker",
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros({mtime_col}) AS fetched_at",
        "value AS body",
    )
