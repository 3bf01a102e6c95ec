"""Entry points for running data quality checks on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.gold.dimensions import CODE_DIMENSIONS
from weirhouse.gold.view import build_gold_tables
from weirhouse.model.schema import MODEL
from weirhouse.quality import columns, exports, products, reconcile
from weirhouse.silver.view import silver_tables
from weirhouse.sources.lake import scratch_lake
from weirhouse.sources.raw import raw_tables

REJECT_TABLE = "rejected_cells"


def raw_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the exports, distinguishing exact duplicates from conflicting versions."""
    return exports.duplicate_keys(raw_tables(spark, data_dir))


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a reject table of the export values that are lost during type conversion."""
    silver = scratch_lake(spark).silver
    silver.write(REJECT_TABLE, exports.unreadable_cells(raw_tables(spark, data_dir)))
    return silver[REJECT_TABLE]


def raw_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the large exports, using approximate distinct counts to keep the cost low."""
    return exports.column_profile(raw_tables(spark, data_dir))


def channel_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are double-counted in or missing from the unified sales table."""
    return reconcile.channel_coverage(silver_tables(spark, data_dir))


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines and revenue missing from each invoice due to a truncated or unparseable page."""
    return reconcile.invoice_reconciliation(silver_tables(spark, data_dir))


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the fact and dimension tables, excluding code dimensions."""
    gold = build_gold_tables(spark, data_dir, *MODEL)
    return columns.audit_columns(
        {name: df for name, df in gold.items() if name not in CODE_DIMENSIONS}
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that share a number or name, directly or transitively."""
    return products.identity_groups(silver_tables(spark, data_dir)["product"])
