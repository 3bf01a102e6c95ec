"""Entry points for silver queries and jobs on a directory of raw tables. Jobs write to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weirhouse.functions.money import total
from weirhouse.functions.text import clean_text
from weirhouse.operators.profile import profile_tables
from weirhouse.session import map_concurrently
from weirhouse.silver.exports import EXPORTS
from weirhouse.silver.tweets import RECORD_KEY, deduplicate_records
from weirhouse.silver.view import ORDER_DAY, apply_storage_layout, silver_tables
from weirhouse.sources.lake import scratch_lake
from weirhouse.sources.raw import raw_tables
from weirhouse.sources.tables import union_by_name

LOOKUP_TABLES = ("productsubcategory", "productcategory", "salesterritory", "location")

# The amount column summed for each table's control total.
CONTROL_AMOUNTS = {
    "salesorderheader": "totaldue",
    "salesorderdetail": "line_total",
    "product": "listprice",
    "sales": "line_total",
}


def silver_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order headers, deduplicated by order id."""
    return silver_tables(spark, data_dir)["salesorderheader"]


def silver_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines with line totals, deduplicated by line id."""
    return silver_tables(spark, data_dir)["salesorderdetail"]


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed customer records, deduplicated by customer id."""
    return silver_tables(spark, data_dir)["customer"]


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed product records, keeping the first exported version of each."""
    return silver_tables(spark, data_dir)["product"]


def silver_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the subcategory, category, territory and stock location lookup tables."""
    silver = silver_tables(spark, data_dir)

    def normalize_lookup(name: str) -> DataFrame:
        df = silver[name].withColumnRenamed(EXPORTS[name].key[0], "id")
        return df.withColumnRenamed("productcategoryid", "parent_id").withColumn(
            "table_name", lit(name)
        )

    return union_by_name(map(normalize_lookup, LOOKUP_TABLES)).select(
        "table_name",
        "id",
        "name",
        "parent_id",
        "countryregioncode",
        "territorygroup",
        "costrate",
    )


def silver_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered line items of every invoice page."""
    return silver_tables(spark, data_dir)["invoice_line"]


def tweet_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of every collected tweet record, cleaned for NLP."""
    records = deduplicate_records(
        raw_tables(spark, data_dir)["tweets"].select(*RECORD_KEY, "text")
    )
    return records.select(*RECORD_KEY, clean_text("text").alias("clean_text"))


def silver_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the unified table of online and offline sales lines."""
    silver = scratch_lake(spark).silver
    silver.write(
        "sales", apply_storage_layout("sales", silver_tables(spark, data_dir)["sales"])
    )
    return silver["sales"].drop(ORDER_DAY)
