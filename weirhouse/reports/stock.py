"""Stock level and inventory turnover reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from weirhouse.functions.money import (
    extended_price,
    safe_divide,
    sum_counts_or_zero,
    total,
)
from weirhouse.reports.revenue import sales_per_product
from weirhouse.sources.tables import Tables, union_by_name


def stock_per_product(tables: Tables) -> DataFrame:
    """Aggregate inventory by product key into total quantity (``on_hand``) and non-null row count (``counts``)."""
    return (
        tables["fact_inventory"]
        .groupBy("product_key")
        .agg(
            F.sum("quantity_on_hand").alias("on_hand"),
            count("quantity_on_hand").alias("counts"),
        )
    )


def stock_by_location(tables: Tables) -> DataFrame:
    """Return each location's stock on hand and share of total stock."""
    per_location = (
        tables["fact_inventory"]
        .groupBy("location_key")
        .agg(
            sum_counts_or_zero("quantity_on_hand").alias("quantity_on_hand"),
            count("*").alias("stock_rows"),
        )
    )
    total_on_hand = F.sum("quantity_on_hand").over(Window.partitionBy())
    return per_location.join(tables["dim_location"], "location_key").select(
        "location_key",
        "location_name",
        "quantity_on_hand",
        "stock_rows",
        safe_divide(col("quantity_on_hand"), total_on_hand).alias("stock_share"),
    )


def inventory_turnover(tables: Tables) -> DataFrame:
    """Compute turnover per category: standard cost of goods sold divided by mean quantity per inventory row."""
    products = union_by_name(
        [sales_per_product(tables), stock_per_product(tables)]
    ).join(tables["dim_product"], "product_key")
    categories = products.groupBy("category").agg(
        total(extended_price(col("units"), col("standard_cost"))).alias("cogs"),
        safe_divide(F.sum("on_hand"), F.sum("counts")).alias("avg_on_hand"),
    )
    return categories.withColumn(
        "turnover", safe_divide(col("cogs"), col("avg_on_hand"))
    )
