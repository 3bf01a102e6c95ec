"""Build the three fact tables by replacing descriptive attributes in silver with dimension keys.

Output columns depend on the silver columns and dimensions passed in, so a report by product skips
the customer and author joins. Unmatched rows get the key -1; key lookups never drop or duplicate
rows. Small dimensions are joined first so that the joins with large dimensions shuffle surrogate
keys instead of strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from weirhouse.functions.dates import date_key
from weirhouse.functions.text import normalize_product_name, map_label
from weirhouse.gold.dimensions import (
    ASPECT_KEYS,
    CHANNEL_KEYS,
    SENTIMENT_KEYS,
    with_context_columns,
)
from weirhouse.model.schema import DIMENSIONS, FACTS, UNKNOWN_KEY
from weirhouse.operators.joins import lookup_join
from weirhouse.silver.tweets import DEFAULT_ASPECT
from weirhouse.sources.tables import Tables

# Placeholder for a null ID in a composite natural key.
MISSING_ID = "<NA>"


def fact_sales(sales: DataFrame, dimensions: Tables) -> DataFrame:
    """Build the sales fact with one row per sales line. Territory comes from the customer, not the order."""
    lines = sales.withColumnRenamed("salesorderid", "sales_order_id").withColumn(
        "date_key", date_key("order_date")
    )
    if "channel" in sales.columns:
        lines = lines.withColumn(
            "channel_key", map_label("channel", CHANNEL_KEYS).cast("bigint")
        )
    lines = _lookup_surrogate_keys(lines, dimensions, "dim_source", "dim_product")
    if "dim_customer" in dimensions:
        customers = _lookup_surrogate_keys(
            _get_known_members("dim_customer", dimensions), dimensions, "dim_territory"
        )
        lines = lookup_join(lines, customers, "customer_id")
    return _select_fact_columns(
        "fact_sales", lines.withColumn("sales_count", lit(1).cast("bigint"))
    )


def fact_sentiment(
    tweets: DataFrame, dimensions: Tables, *passthrough_cols: str
) -> DataFrame:
    """Build the sentiment fact with one row per tweet, appending ``passthrough_cols`` from silver.

    Tweets reference products by name rather than ID; if several products share a name, the lowest
    key is used. Unrecognized aspect and sentiment labels default to General and neutral.
    """
    df = with_context_columns(tweets).withColumns(
        {
            "date_key": date_key("event_date"),
            "aspect_key": map_label(
                "aspect_en", ASPECT_KEYS, ASPECT_KEYS[DEFAULT_ASPECT]
            ).cast("bigint"),
            "sentiment_key": map_label(
                "sentiment", SENTIMENT_KEYS, SENTIMENT_KEYS["neutral"]
            ).cast("bigint"),
            "tweet_count": lit(1).cast("bigint"),
            "named_product": normalize_product_name("product_name"),
        }
    )
    df = _lookup_surrogate_keys(df, dimensions, "dim_tweet_context")
    if "dim_product" in dimensions:
        products_by_name = _get_known_members("dim_product", dimensions).groupBy(
            normalize_product_name("product_name").alias("named_product")
        )
        df = lookup_join(
            df,
            products_by_name.agg(F.min("product_key").alias("product_key")),
            "named_product",
        )
    return _select_fact_columns(
        "fact_sentiment",
        _lookup_surrogate_keys(df, dimensions, "dim_author"),
        *passthrough_cols
    )


def fact_inventory(
    inventory: DataFrame, dimensions: Tables, per_day: bool = False
) -> DataFrame:
    """Build the inventory fact with one row per stock count.

    Dates missing from the supplied date dimension map to the Unknown member. The natural key is
    product and location, so the warehouse keeps only the first count loaded. With ``per_day``, the
    key also includes the date, so recounts accumulate as daily snapshots.
    """
    df = inventory.withColumnsRenamed(
        {"productid": "product_id", "locationid": "location_id"}
    )
    df = df.withColumn("counted_on", date_key("modifieddate"))
    df = df.withColumn(
        "inv_bk",
        composite_key(
            "product_id", "location_id", *(["counted_on"] if per_day else [])
        ),
    )
    if "dim_date" in dimensions:
        date_lookup = dimensions["dim_date"].select(
            "date_key", col("date_key").alias("counted_on")
        )
        df = lookup_join(df, date_lookup, "counted_on")
    else:
        df = df.withColumnRenamed("counted_on", "date_key")
    df = _lookup_surrogate_keys(df, dimensions, "dim_product", "dim_location")
    return _select_fact_columns(
        "fact_inventory", df.withColumnRenamed("quantity", "quantity_on_hand")
    )


def composite_key(*id_cols: str) -> Column:
    """Concatenate integer ID columns into an underscore-separated string key."""
    return concat_ws(
        "_", *[coalesce(col(name).cast("string"), lit(MISSING_ID)) for name in id_cols]
    )


def _get_known_members(name: str, dimensions: Tables) -> DataFrame:
    spec = DIMENSIONS[name]
    return dimensions[name].where(col(spec.primary_key) != UNKNOWN_KEY)


def _lookup_surrogate_keys(
    df: DataFrame, dimensions: Tables, *dimension_names: str
) -> DataFrame:
    """Look up each dimension's surrogate key by natural key, skipping dimensions that were not supplied."""
    for name in dimension_names:
        if name in dimensions:
            spec = DIMENSIONS[name]
            key_lookup = _get_known_members(name, dimensions).select(
                *spec.natural_key, spec.primary_key
            )
            df = lookup_join(df, key_lookup, *spec.natural_key)
    return df


def _select_fact_columns(name: str, df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the declared columns, natural key first, and fill null foreign keys with the Unknown key.

    An unknown channel stays null so that it fails model validation.
    """
    spec = FACTS[name]
    available_cols = set(df.columns)
    columns = [
        column
        for column in dict.fromkeys([*spec.natural_key, *spec.attributes])
        if column in available_cols
    ]
    keys_to_fill = [
        column
        for column in spec.foreign_keys
        if column in available_cols and column != "channel_key"
    ]
    return df.select(*columns, *passthrough_cols).fillna(UNKNOWN_KEY, keys_to_fill)
