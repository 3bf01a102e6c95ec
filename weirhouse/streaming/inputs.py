"""Streaming readers for raw tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.silver.exports import EXPORTS
from weirhouse.sources.csv_files import string_schema
from weirhouse.sources.raw import RECORD_SCHEMAS

_SCHEMAS = {
    **RECORD_SCHEMAS,
    **{
        export.source: string_schema(list(export.columns)).add("row_no", "long")
        for export in EXPORTS.values()
    },
}


def read_raw_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a raw table from Parquet files discovered recursively under ``input_dir``, oldest first.

    Set ``files_per_batch`` to split a backlog across multiple micro-batches.
    """
    reader = spark.readStream.schema(_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
