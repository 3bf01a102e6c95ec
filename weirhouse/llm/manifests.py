"""Manifests for directories whose files are written directly by Spark tasks.

Files are content-addressed and written atomically, so task retries are idempotent.
Spark commits the manifest only from successful tasks, and readers open only the files it lists.
"""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.sources.tables import write_table

_MANIFEST_FOLDER = "manifest.parquet"


def write_manifest(files: DataFrame, root: str) -> DataFrame:
    """Run the tasks that write ``files`` and commit the manifest. Fails if ``root`` already has a manifest."""
    return write_table(files, f"{root}/{_MANIFEST_FOLDER}").table


def read_manifest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read the manifest, which has one row per committed file."""
    return spark.read.schema(schema).parquet(f"{root}/{_MANIFEST_FOLDER}")


def repartition_files(files: DataFrame, num_files: int) -> DataFrame:
    """Repartition to about one task per file. Spark would otherwise size partitions by the few bytes of the file names."""
    return files.repartitionByRange(max(num_files, 1), "file")
