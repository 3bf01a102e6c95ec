"""Streaming bronze ingestion that stores each version of an incoming file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2
from pyspark.sql.streaming import StreamingQuery

from weirhouse.ingest.bronze import with_bronze_names
from weirhouse.sources.raw import FILE_SCHEMA
from weirhouse.streaming.sink import start_query


class BronzeIngest:
    """Ingests raw files, with their paths and modification times, into a table partitioned by format."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._table = f"{root}/files"

    def start(
        self,
        files_df: DataFrame,
        until_caught_up: bool = False,
        trigger_interval: str = "0 seconds",
    ) -> StreamingQuery:
        """Start or resume ingesting a stream of ``path``, ``modified_at`` and ``content``.

        No shuffle is needed. Spark's file sink logs each batch's output, so replays do not create duplicates.
        Set ``trigger_interval`` to space out the triggers when the stream comes from ``stream_files``.
        """
        supported_df = with_bronze_names(files_df).where(col("format").isNotNull())
        writer = (
            supported_df.writeStream.format("parquet")
            .partitionBy("format")
            .option("path", self._table)
        )
        return start_query(
            writer.trigger(processingTime=trigger_interval), self._root, until_caught_up
        )

    def files(self) -> DataFrame:
        """Read the table of ingested files."""
        return self._spark.read.schema(
            f"{FILE_SCHEMA}, bronze_name string, format string"
        ).parquet(self._table)

    def checksums(self) -> DataFrame:
        """Return the size and SHA-256 digest of each ingested file, for comparison with its source."""
        return self.files().select(
            "path",
            "format",
            "bronze_name",
            octet_length("content").cast("bigint").alias("size_bytes"),
            sha2("content", 256).alias("content_sha256"),
        )
