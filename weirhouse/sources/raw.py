"""Raw inputs: string-typed database exports, nested tweets, invoice pages and staged files."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.session import tune_partitioning
from weirhouse.sources import storage
from weirhouse.sources.tables import TableFolder

# All export columns are strings except row_no, the record's position in its export.
EXPORT_TABLES = (
    "salesorderheader",
    "salesorderdetail",
    "salescustomer",
    "product",
    "productsubcategory",
    "productcategory",
    "salesterritory",
    "productinventory",
    "stocklocation",
)

_RESERVED_HEADERS = {"group": "territorygroup"}

_USER = "struct<id_str string, name string, screen_name string, followers_count bigint, verified boolean>"
_LABELS = (
    "struct<sentiment string, aspect string, product string, category string, subcategory string,"
    " product_bias string, spike boolean>"
)


def _build_tweet_schema(user_field: str, labels_field: str) -> str:
    return (
        f"id_str string, created_at string, text string, lang string, {user_field} {_USER},"
        f" retweet_count bigint, favorite_count bigint, source string, {labels_field} {_LABELS}"
    )


# The tweet schema in the source feed, and the table column names for its two nested structs.
FEED_SCHEMA = _build_tweet_schema("user", "_meta")
FEED_TO_TABLE_NAMES = {"user": "user_info", "_meta": "meta"}

TWEET_SCHEMA = (
    f"source_file string, record_no bigint, {_build_tweet_schema('user_info', 'meta')}"
)
PAGE_SCHEMA = "source_file string, page_no bigint, text string, modified_at timestamp"
FILE_SCHEMA = "path string, modified_at timestamp, content binary"
RECORD_SCHEMAS = {
    "tweets": TWEET_SCHEMA,
    "invoice_pages": PAGE_SCHEMA,
    "source_files": FILE_SCHEMA,
    "invoice_pdfs": FILE_SCHEMA,
}


class _RawFolder(TableFolder):
    def __getitem__(self, name: str) -> DataFrame:
        df = super().__getitem__(name)
        tune_partitioning(self.spark, storage.size_of(self.spark, self.path(name)))
        return df


def raw_tables(spark: SparkSession, data_dir: str) -> TableFolder:
    """Return the raw Parquet tables in ``data_dir``. Reading a table tunes the session's partitioning to its size."""
    return _RawFolder(spark, data_dir, RECORD_SCHEMAS)


def plain_header(name: str) -> str:
    """Trim and lowercase a column name, renaming it if it is a reserved word."""
    normalized = name.strip().lower()
    return _RESERVED_HEADERS.get(normalized, normalized)


def normalize_headers(export_df: DataFrame) -> DataFrame:
    """Normalize the export's column names with ``plain_header``."""
    column_names = list(map(plain_header, export_df.columns))
    return (
        export_df
        if column_names == export_df.columns
        else export_df.toDF(*column_names)
    )
