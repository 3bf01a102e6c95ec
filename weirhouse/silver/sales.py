"""Build the unified sales table: online lines from the exports, offline lines from parsed invoices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, first, lit, min_by

from weirhouse.operators.joins import lookup_join, prunable_lookup_join
from weirhouse.silver.invoices import PAGE_KEY
from weirhouse.sources.tables import Tables

ONLINE, OFFLINE = "Online", "Offline"

# Ingestion source type for each sales channel.
SOURCE_TYPES = {ONLINE: "csv_online", OFFLINE: "pdf_offline"}

# Name of the optional table in a silver view that exposes ``lines_per_order``.
SALES_OUTLINE_TABLE = "sales_outline"


def sales_lines(silver: Tables, invoice_items: DataFrame) -> DataFrame:
    """Union online and offline sales lines. An order present in both sources keeps both sets of lines."""
    products = silver["product"]
    online = online_lines(
        silver["salesorderheader"], silver["salesorderdetail"], products
    )
    return online.unionByName(offline_lines(invoice_items, products).drop(*PAGE_KEY))


def lines_per_order(silver: Tables, invoice_items: DataFrame) -> DataFrame:
    """Return line counts (``lines``) matching ``sales_lines``, with their ``order_date`` and ``source_type``.

    Order lines are pre-aggregated before the header join, so a very large order does not skew it.
    """
    line_counts = (
        silver["salesorderdetail"]
        .groupBy("salesorderid")
        .agg(count("*").alias("lines"))
    )
    orders = line_counts.join(
        silver["salesorderheader"].where("onlineorderflag"), "salesorderid"
    )
    online = orders.select("orderdate", lit(SOURCE_TYPES[ONLINE]), "lines")
    offline = invoice_items.select(
        col("order_date").cast("timestamp_ntz"), lit(SOURCE_TYPES[OFFLINE]), lit(1)
    )
    return online.union(offline).toDF("order_date", "source_type", "lines")


def sales_outline(silver: Tables) -> DataFrame:
    """Return the cheapest available table with the ``order_date`` and ``source_type`` of all sales."""
    return silver[SALES_OUTLINE_TABLE if SALES_OUTLINE_TABLE in silver else "sales"]


def online_lines(
    headers: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Build sales lines for online orders, with dates and customer from the order header."""
    orders = headers.where("onlineorderflag").select(
        "salesorderid", "orderdate", "shipdate", "customerid"
    )
    online_sales = lookup_join(order_lines, orders, "salesorderid", how="inner")
    product_lookup = products.groupBy("productid").agg(
        *[first(name).alias(name) for name in ("productnumber", "name")]
    )
    return prunable_lookup_join(online_sales, product_lookup, "productid").select(
        col("salesorderdetailid").cast("string").alias("sales_line_id"),
        "salesorderid",
        "salesorderdetailid",
        col("orderdate").alias("order_date"),
        col("shipdate").alias("ship_date"),
        col("customerid").alias("customer_id"),
        col("productid").alias("product_id"),
        col("productnumber").alias("product_number"),
        col("name").alias("product_name"),
        col("orderqty").alias("order_qty"),
        col("unitprice").alias("unit_price"),
        col("unitpricediscount").alias("unit_price_discount"),
        "line_total",
        lit(ONLINE).alias("channel"),
        lit(SOURCE_TYPES[ONLINE]).alias("source_type"),
        lit(False).alias("truncated_flag"),
    )


def offline_lines(invoice_items: DataFrame, products: DataFrame) -> DataFrame:
    """Convert invoice items to sales lines, keeping their source file and page.

    The join key is the product number, because printed names may be truncated.
    """
    product_ids = products.groupBy(col("productnumber").alias("product_number")).agg(
        min_by("productid", "row_no").alias("product_id")
    )
    return prunable_lookup_join(invoice_items, product_ids, "product_number").select(
        concat_ws("-", "salesorderid", "line_no").alias("sales_line_id"),
        "salesorderid",
        lit(None).cast("bigint").alias("salesorderdetailid"),
        col("order_date").cast("timestamp_ntz"),
        col("ship_date").cast("timestamp_ntz"),
        "customer_id",
        "product_id",
        "product_number",
        "product_name",
        col("qty").alias("order_qty"),
        "unit_price",
        col("disc_pct").alias("unit_price_discount"),
        "line_total",
        lit(OFFLINE).alias("channel"),
        lit(SOURCE_TYPES[OFFLINE]).alias("source_type"),
        "truncated_flag",
        *PAGE_KEY,
    )
