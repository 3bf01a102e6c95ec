"""Data quality audits for the raw exports: duplicate keys, unparseable values and a lightweight column profile."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    length,
    lit,
    posexplode,
    trim,
    when,
)

from weirhouse.functions.cells import CELL_RULES, as_text
from weirhouse.functions.sketches import distinct_estimate
from weirhouse.gold.facts import composite_key
from weirhouse.operators.profile import with_labels, profile_columns
from weirhouse.session import map_concurrently
from weirhouse.silver.exports import (
    EXPORTS,
    ExportSpec,
    select_export_columns,
    cast_columns,
)
from weirhouse.sources.raw import normalize_headers
from weirhouse.sources.tables import Tables, union_by_name

# The exports that grow with the business; the four lookup tables are small enough to inspect manually.
GROWING_EXPORTS = (
    "salesorderheader",
    "salesorderdetail",
    "customer",
    "product",
    "productinventory",
)

_LOSSY_RULES = ("integer", "amount", "time")


def duplicate_keys(raw: Tables) -> DataFrame:
    """Return each duplicate natural key with its row count, distinct version count and the row number silver keeps.

    Identical rows are aggregated before the shuffle and versions are counted in a second aggregation,
    so a key with many rows or versions does not cause skew.
    """

    def find_duplicates(export: ExportSpec, df: DataFrame) -> DataFrame:
        data_columns = [name for name in df.columns if name != "row_no"]
        versions = (
            cast_columns(df, export, export.key)
            .groupBy(*data_columns)
            .agg(count("*").alias("copies"), F.min("row_no").alias("first_row"))
        )
        key_stats = versions.groupBy(*export.key).agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            F.min("first_row").alias("kept_row_no"),
        )
        return key_stats.where("row_count > 1").select(
            composite_key(*export.key).alias("natural_key"),
            "row_count",
            "versions",
            "kept_row_no",
        )

    return _audit_exports(raw, find_duplicates)


def unreadable_cells(raw: Tables) -> DataFrame:
    """Return the non-blank cells that become null when cast to their expected type."""

    def unpivot_typed_columns(export: ExportSpec, df: DataFrame) -> DataFrame:
        rules = {
            name: rule for name, rule in export.columns.items() if rule in _LOSSY_RULES
        }
        cells = select_export_columns(df, export).select(
            "row_no", posexplode(array(*rules)).alias("place", "raw_value")
        )
        return cells.select(
            "row_no",
            get(lit(list(rules)), "place").alias("column_name"),
            get(lit(list(rules.values())), "place").alias("expected"),
            "raw_value",
        )

    casts_to_null = [
        when(col("expected") == rule, CELL_RULES[rule]("raw_value").isNull())
        for rule in _LOSSY_RULES
    ]
    return _audit_exports(raw, unpivot_typed_columns).where(
        coalesce(*casts_to_null) & (trim(as_text("raw_value")) != "")
    )


def column_profile(raw: Tables) -> DataFrame:
    """Return each column's row count, null count, max length and approximate distinct count in one scan per table."""

    def profile_export(_: ExportSpec, df: DataFrame) -> DataFrame:
        return profile_columns(
            df,
            [name for name in df.columns if name != "row_no"],
            row_count=lambda _: count("*"),
            null_count=lambda name: count_if(isnull(name)),
            max_length=lambda name: F.max(length(name)).cast("bigint"),
            approx_distinct=lambda name: distinct_estimate(col(name)),
        )

    return _audit_exports(raw, profile_export)


def _audit_exports(
    raw: Tables, audit: Callable[[ExportSpec, DataFrame], DataFrame]
) -> DataFrame:
    def run_audit(name: str) -> DataFrame:
        export = EXPORTS[name]
        return with_labels(
            audit(export, normalize_headers(raw[export.source])),
            table_name=export.source,
        )

    return union_by_name(map_concurrently(run_audit, GROWING_EXPORTS).values())
