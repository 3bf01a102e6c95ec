"""Product cost and price history as a slowly changing dimension (SCD Type 2)."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from weirhouse.operators.dedupe import last_per_key
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.numbering import number_in_order
from weirhouse.silver.exports import EXPORTS, parse_export
from weirhouse.sources.commits import TableSet

_PRICE_COLUMNS = ("standard_cost", "list_price")
_PRICE_SCHEMA = "standard_cost decimal(18,4), list_price decimal(18,4)"
_VERSION_KEY = ("product_id", "valid_from")

_SCHEMAS = {
    "observations": f"product_id bigint, {_PRICE_SCHEMA}, valid_from timestamp_ntz, row_no bigint, load_no int",
    "versions": (
        f"product_id bigint, version_no bigint, {_PRICE_SCHEMA},"
        " valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    ),
}


class ProductHistory:
    """Persisted SCD Type 2 history that supports merging product exports out of date order.

    Observations with unchanged prices are stored too: a late-arriving row can fall between two
    identical ones and turn the second into a new version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._tables = TableSet(spark, root, _SCHEMAS)

    def versions(self) -> DataFrame:
        """Return the stored versions. Each product's validity periods have no gaps or overlaps."""
        return self._tables.current()["versions"]

    def merge(self, raw_products: DataFrame) -> int:
        """Merge an export and return the number of new observations. Only affected products are recomputed."""
        transaction = self._tables.begin()
        existing = transaction.base["observations"]
        incoming = get_price_observations(raw_products)
        new_observations = incoming.subtract(
            existing.select(*incoming.columns)
        ).withColumn("load_no", lit(transaction.number))
        append_result = transaction.append("observations", new_observations)
        if append_result.metrics["rows"]:
            affected_ids = append_result.table.select("product_id").distinct()
            affected_observations = lookup_join(
                existing, affected_ids, "product_id", how="left_semi"
            ).unionByName(append_result.table)
            rebuilt_versions = build_price_versions(
                last_per_key(affected_observations, _VERSION_KEY, ["load_no"])
            )
            unchanged_versions = lookup_join(
                transaction.base["versions"],
                affected_ids,
                "product_id",
                how="left_anti",
            )
            transaction.replace(
                "versions", unchanged_versions.unionByName(rebuilt_versions)
            )
            transaction.commit()
        return append_result.metrics["rows"]


def get_price_observations(raw_products: DataFrame) -> DataFrame:
    """Return the cost and price per product and modification time, keeping the last row among duplicates."""
    export_spec = replace(
        EXPORTS["product"],
        columns={**EXPORTS["product"].columns, "modifieddate": "time"},
    )
    observations = parse_export(raw_products, export_spec).select(
        col("productid").alias("product_id"),
        col("standardcost").alias("standard_cost"),
        col("listprice").alias("list_price"),
        col("modifieddate").alias("valid_from"),
        "row_no",
    )
    return last_per_key(
        observations.dropna(subset=list(_VERSION_KEY)), _VERSION_KEY, ["row_no"]
    )


def build_price_versions(observations: DataFrame) -> DataFrame:
    """Build one version for each product's first observation and each subsequent cost or price change.

    Adjacent rows are found with a self-join on row number. A window partitioned by product would
    cause skew by putting the entire history of a frequently repriced product into one task.
    """
    numbered = number_in_order(
        observations.select(*_VERSION_KEY, *_PRICE_COLUMNS), _VERSION_KEY, "step"
    )
    prices = struct(*_PRICE_COLUMNS)
    previous_prices = numbered.select(
        "product_id", (col("step") + 1).alias("step"), prices.alias("prices_before")
    )
    changes = numbered.join(previous_prices, ["product_id", "step"], "left").where(
        ~prices.eqNullSafe(col("prices_before"))
    )

    version_starts = number_in_order(
        changes.select(*_VERSION_KEY, *_PRICE_COLUMNS), _VERSION_KEY, "step"
    )
    version_ends = version_starts.select(
        "product_id",
        (col("step") - 1).alias("step"),
        col("valid_from").alias("valid_to"),
    )
    first_row_numbers = version_starts.groupBy("product_id").agg(
        F.min("step").alias("first_step")
    )
    return lookup_join(
        version_starts.join(version_ends, ["product_id", "step"], "left"),
        first_row_numbers,
        "product_id",
    ).select(
        "product_id",
        (col("step") - col("first_step") + 1).alias("version_no"),
        *_PRICE_COLUMNS,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
