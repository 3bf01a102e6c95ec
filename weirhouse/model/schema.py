"""Table specifications for the dimensional model. Checks, DDL and loads are all derived from them."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

KEY_SUFFIX = "_key"

# The unknown member, referenced by facts that have no matching dimension row.
UNKNOWN_KEY = -1
UNKNOWN = "Unknown"

# Values are not truncated in the lake; only the database enforces declared lengths and precisions.
_LAKE_TYPES = {
    "BIGINT": LongType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "NUMERIC": DecimalType(18, 4),
    "VARCHAR": StringType(),
}

# These cannot overflow: silver already casts amounts to this type, and the jobs generate the enum values.
_AMOUNT_TYPE = "NUMERIC(18,4)"
_ENUM_COLUMNS = {
    "month_name",
    "customer_type",
    "channel_name",
    "source_type",
    "aspect_name",
    "sentiment_label",
}


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns and SQL types, starting with the primary key.

    The natural key identifies a row across builds, whereas a surrogate key may differ between them.
    """

    name: str
    natural_key: tuple[str, ...]
    columns: Mapping[str, str]

    @property
    def primary_key(self) -> str:
        """The name of the surrogate key column."""
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        """All columns except the primary key."""
        return list(self.columns)[1:]

    @property
    def foreign_keys(self) -> dict[str, str]:
        """A mapping from each foreign key column to the dimension whose primary key has the same name."""
        dimension_by_key = {spec.primary_key: spec.name for spec in DIMENSIONS.values()}
        return {
            column: dimension_by_key[column]
            for column in self.attributes
            if column.endswith(KEY_SUFFIX)
        }

    @property
    def limits(self) -> dict[str, int]:
        """The maximum characters or integer digits of each column that source data can overflow."""
        type_params = {
            name: sql_type.partition("(")[2].rstrip(")").partition(",")
            for name, sql_type in self.columns.items()
            if sql_type != _AMOUNT_TYPE and name not in _ENUM_COLUMNS
        }
        return {
            name: int(size) - int(scale or 0)
            for name, (size, _, scale) in type_params.items()
            if size
        }

    @property
    def schema(self) -> StructType:
        """The Spark schema of the table in the lake."""
        return StructType(
            [
                StructField(name, _LAKE_TYPES[sql_type.partition("(")[0]])
                for name, sql_type in self.columns.items()
            ]
        )

    def with_limits(self, limits: Mapping[str, int]) -> "TableSpec":
        """Return a copy with the given size limits, ignoring columns that have no existing limit."""
        overrides = {
            name: (
                f"VARCHAR({limit})" if self.is_text(name) else f"NUMERIC({limit + 4},4)"
            )
            for name, limit in limits.items()
            if name in self.limits
        }
        return replace(self, columns={**self.columns, **overrides})

    def is_text(self, column: str) -> bool:
        """Return whether the column is a VARCHAR, whose limit is measured in characters."""
        return self.columns[column].startswith("VARCHAR")


def _define_table(name: str, natural_key: str, columns: str) -> tuple[str, TableSpec]:
    return name, TableSpec(
        name,
        tuple(natural_key.split(", ")),
        dict(item.split() for item in columns.split(", ")),
    )


# Name, natural key and columns of each table, as expected by BI tools.
DIMENSIONS = dict(
    [
        _define_table(
            "dim_date",
            "date_key",
            "date_key BIGINT, full_date DATE, day BIGINT, month BIGINT, month_name VARCHAR(20), quarter BIGINT,"
            " year BIGINT",
        ),
        _define_table(
            "dim_product",
            "product_id",
            "product_key BIGINT, product_id BIGINT, product_name VARCHAR(255), product_number VARCHAR(50),"
            " color VARCHAR(50), size VARCHAR(50), category VARCHAR(100), subcategory VARCHAR(100),"
            " standard_cost NUMERIC(18,4), list_price NUMERIC(18,4)",
        ),
        _define_table(
            "dim_customer",
            "customer_id",
            "customer_key BIGINT, customer_id BIGINT, customer_type VARCHAR(20), territory_id BIGINT",
        ),
        _define_table(
            "dim_territory",
            "territory_id",
            "territory_key BIGINT, territory_id BIGINT, territory_name VARCHAR(50), country_region_code VARCHAR(10),"
            " territory_group VARCHAR(50)",
        ),
        _define_table(
            "dim_channel", "channel_key", "channel_key BIGINT, channel_name VARCHAR(20)"
        ),
        _define_table(
            "dim_source", "source_type", "source_key BIGINT, source_type VARCHAR(20)"
        ),
        _define_table(
            "dim_location",
            "location_id",
            "location_key BIGINT, location_id BIGINT, location_name VARCHAR(50), cost_rate NUMERIC(10,4)",
        ),
        _define_table(
            "dim_aspect", "aspect_key", "aspect_key BIGINT, aspect_name VARCHAR(50)"
        ),
        _define_table(
            "dim_sentiment",
            "sentiment_key",
            "sentiment_key BIGINT, sentiment_label VARCHAR(20), sentiment_score BIGINT",
        ),
        _define_table(
            "dim_author",
            "screen_name",
            "author_key BIGINT, screen_name VARCHAR(100), verified BOOLEAN",
        ),
        _define_table(
            "dim_tweet_context",
            "lang, source_app",
            "context_key BIGINT, lang VARCHAR(10), source_app VARCHAR(50)",
        ),
    ]
)

FACTS = dict(
    [
        _define_table(
            "fact_sales",
            "sales_line_id",
            "sales_key BIGINT, date_key BIGINT, customer_key BIGINT, territory_key BIGINT, product_key BIGINT,"
            " channel_key BIGINT, source_key BIGINT, sales_line_id VARCHAR(40), sales_order_id BIGINT,"
            " order_qty BIGINT, unit_price NUMERIC(18,4), unit_price_discount NUMERIC(18,4),"
            " line_total NUMERIC(18,4), sales_count BIGINT",
        ),
        _define_table(
            "fact_inventory",
            "inv_bk",
            "inventory_key BIGINT, date_key BIGINT, product_key BIGINT, location_key BIGINT,"
            " quantity_on_hand BIGINT, inv_bk VARCHAR(40)",
        ),
        _define_table(
            "fact_sentiment",
            "tweet_id",
            "sentiment_fact_key BIGINT, date_key BIGINT, product_key BIGINT, aspect_key BIGINT,"
            " sentiment_key BIGINT, author_key BIGINT, context_key BIGINT, tweet_id VARCHAR(32),"
            " followers_count BIGINT, favorite_count BIGINT, retweet_count BIGINT, engagement_total BIGINT,"
            " sentiment_score BIGINT, tweet_count BIGINT",
        ),
    ]
)

# Dimensions come first so that a database can create and load the tables in dependency order.
MODEL = {**DIMENSIONS, **FACTS}

# The measure whose sum serves as each fact's control total.
CONTROL_MEASURES = {
    "fact_sales": "line_total",
    "fact_inventory": "quantity_on_hand",
    "fact_sentiment": "engagement_total",
}


def widen_model(max_chars: int = 32_000, max_digits: int = 14) -> dict[str, TableSpec]:
    """Return the model with wider text and numeric columns, for sources that exceed the declared limits."""
    return {
        name: spec.with_limits(
            {
                column: max_chars if spec.is_text(column) else max_digits
                for column in spec.limits
            }
        )
        for name, spec in MODEL.items()
    }
