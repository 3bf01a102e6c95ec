"""Build the eleven dimensions from the full silver layer so their keys are independent of the load window."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    date_format,
    dayofmonth,
    month,
    quarter,
    when,
    year,
)

from weirhouse.functions.dates import date_key
from weirhouse.model.schema import DIMENSIONS, UNKNOWN, UNKNOWN_KEY
from weirhouse.operators.dedupe import first_per_key
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.numbering import number_in_order
from weirhouse.silver.sales import OFFLINE, ONLINE, sales_outline
from weirhouse.silver.tweets import ASPECT_NAMES, RECORD_KEY, SENTIMENT_SCORES
from weirhouse.sources.tables import Tables, create_local_dataframe, union_by_name

CODE_DIMENSIONS = ("dim_channel", "dim_source", "dim_aspect", "dim_sentiment")

# Surrogate keys for the three static code dimensions. These have no Unknown member.
CHANNEL_KEYS = {ONLINE: 1, OFFLINE: 2}
ASPECT_KEYS = {name: key for key, name in enumerate(ASPECT_NAMES.values(), start=1)}
SENTIMENT_KEYS = {label: key for key, label in enumerate(SENTIMENT_SCORES, start=1)}

_CODE_MEMBERS = {
    "dim_channel": [(key, name) for name, key in CHANNEL_KEYS.items()],
    "dim_aspect": [(key, name) for name, key in ASPECT_KEYS.items()],
    "dim_sentiment": [
        (key, label, SENTIMENT_SCORES[label]) for label, key in SENTIMENT_KEYS.items()
    ],
}


def build_dimension(name: str, silver: Tables) -> DataFrame:
    """Build the dimension ``name`` with the columns declared in the model."""
    if name in _CODE_MEMBERS:
        return create_local_dataframe(
            SparkSession.active(), _CODE_MEMBERS[name], DIMENSIONS[name].schema
        )
    return _BUILDERS[name](silver)


def dim_date(silver: Tables) -> DataFrame:
    """Build the date dimension from sales, tweet and optional inventory dates. Gaps are not filled."""
    date_dfs = [
        sales_outline(silver).select("order_date"),
        silver["sentiment"].select("event_date"),
    ]
    if "productinventory" in silver:
        date_dfs.append(silver["productinventory"].select("modifieddate"))
    return build_date_dimension(*date_dfs)


def build_date_dimension(*date_dfs: DataFrame) -> DataFrame:
    """Build a date dimension from the distinct dates in single-column date or timestamp DataFrames."""
    dates = (
        union_by_name(
            df.select(df[0].cast("date").alias("full_date")) for df in date_dfs
        )
        .dropna()
        .distinct()
    )
    members = dates.withColumns(
        {
            "date_key": date_key("full_date"),
            "day": dayofmonth("full_date"),
            "month": month("full_date"),
            "month_name": date_format("full_date", "MMMM"),
            "quarter": quarter("full_date"),
            "year": year("full_date"),
        }
    )
    return _add_unknown_member(
        "dim_date", members, day=-1, month=-1, month_name=UNKNOWN, quarter=-1, year=-1
    )


def dim_product(silver: Tables) -> DataFrame:
    """Build the product dimension with its category hierarchy.

    Uncategorized products are parts, so they default to 'Components' rather than 'Unknown'.
    """
    subcategories = silver["productsubcategory"].select(
        "productsubcategoryid", "productcategoryid", col("name").alias("subcategory")
    )
    categories = silver["productcategory"].select(
        "productcategoryid", col("name").alias("category")
    )
    products = lookup_join(
        lookup_join(silver["product"], subcategories, "productsubcategoryid"),
        categories,
        "productcategoryid",
    )
    members = products.fillna(
        {"category": "Components", "subcategory": "Other Components"}
    ).withColumnsRenamed(
        {
            "productid": "product_id",
            "name": "product_name",
            "productnumber": "product_number",
            "standardcost": "standard_cost",
            "listprice": "list_price",
        }
    )
    string_defaults = dict.fromkeys(
        ["product_name", "product_number", "category", "subcategory"], UNKNOWN
    )
    return _assign_surrogate_keys(
        "dim_product",
        members,
        **string_defaults,
        standard_cost=Decimal(0),
        list_price=Decimal(0)
    )


def dim_customer(silver: Tables) -> DataFrame:
    """Build the customer dimension. Customers with both a person ID and a store ID are 'Individual'."""
    customer_type = when(col("personid").isNotNull(), "Individual").when(
        col("storeid").isNotNull(), "Store"
    )
    members = silver["customer"].select(
        col("customerid").alias("customer_id"),
        customer_type.otherwise(UNKNOWN).alias("customer_type"),
        col("territoryid").alias("territory_id"),
    )
    return _assign_surrogate_keys("dim_customer", members, customer_type=UNKNOWN)


def dim_territory(silver: Tables) -> DataFrame:
    """Build the sales territory dimension."""
    renames = {
        "name": "territory_name",
        "countryregioncode": "country_region_code",
        "territorygroup": "territory_group",
    }
    members = silver["salesterritory"].withColumnsRenamed(
        {"territoryid": "territory_id", **renames}
    )
    return _assign_surrogate_keys(
        "dim_territory", members, **dict.fromkeys(renames.values(), UNKNOWN)
    )


def dim_location(silver: Tables) -> DataFrame:
    """Build the location dimension, including locations with no inventory."""
    renames = {
        "locationid": "location_id",
        "name": "location_name",
        "costrate": "cost_rate",
    }
    members = silver["location"].withColumnsRenamed(renames)
    return _assign_surrogate_keys(
        "dim_location", members, location_name=UNKNOWN, cost_rate=Decimal(0)
    )


def dim_source(silver: Tables) -> DataFrame:
    """Build the source dimension from the distinct sales source types (at most one per channel)."""
    sales = sales_outline(silver)
    source_types = sorted(sales.agg(collect_set("source_type")).first()[0])
    members = [(UNKNOWN_KEY, UNKNOWN), *enumerate(source_types, start=1)]
    return create_local_dataframe(
        sales.sparkSession, members, DIMENSIONS["dim_source"].schema
    )


def dim_author(silver: Tables) -> DataFrame:
    """Build the author dimension, deduplicated by exact screen name. ``verified`` comes from the first tweet."""
    tweets_with_author = silver["sentiment"].where(col("screen_name") != UNKNOWN)
    members = first_per_key(tweets_with_author, ["screen_name"], RECORD_KEY)
    return _assign_surrogate_keys(
        "dim_author", members, screen_name=UNKNOWN, verified=False
    )


def dim_tweet_context(silver: Tables) -> DataFrame:
    """Build the junk dimension of language and source app. A pair with both unknown is the Unknown member."""
    pairs = with_context_columns(silver["sentiment"]).select("lang", "source_app")
    members = pairs.where(
        (col("lang") != UNKNOWN) | (col("source_app") != UNKNOWN)
    ).distinct()
    return _assign_surrogate_keys(
        "dim_tweet_context", members, lang=UNKNOWN, source_app=UNKNOWN
    )


def with_context_columns(tweets: DataFrame) -> DataFrame:
    """Return tweets with ``lang`` and ``source_app`` conformed to the tweet context dimension."""
    return tweets.withColumnRenamed("source", "source_app").fillna(
        UNKNOWN, ["lang", "source_app"]
    )


def _assign_surrogate_keys(
    name: str, members: DataFrame, **unknown_values: object
) -> DataFrame:
    """Assign surrogate keys 1..n in natural key order and add the Unknown member."""
    spec = DIMENSIONS[name]
    keyed_members = number_in_order(
        members.select(*spec.attributes), spec.natural_key, spec.primary_key
    )
    return _add_unknown_member(name, keyed_members, **unknown_values)


def _add_unknown_member(
    name: str, members: DataFrame, **unknown_values: object
) -> DataFrame:
    spec = DIMENSIONS[name]
    unknown_row = (
        UNKNOWN_KEY,
        *[unknown_values.get(column) for column in spec.attributes],
    )
    return create_local_dataframe(
        members.sparkSession, [unknown_row], spec.schema
    ).unionByName(members)


_BUILDERS = {
    "dim_date": dim_date,
    "dim_product": dim_product,
    "dim_customer": dim_customer,
    "dim_territory": dim_territory,
    "dim_source": dim_source,
    "dim_location": dim_location,
    "dim_author": dim_author,
    "dim_tweet_context": dim_tweet_context,
}
