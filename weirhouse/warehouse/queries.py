"""Batch loads from a directory of raw tables into a temporary warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.errors import MissingInputError
from weirhouse.gold.dimensions import build_date_dimension
from weirhouse.gold.facts import fact_inventory
from weirhouse.gold.view import build_gold_tables
from weirhouse.gold.window import SalesPeriod, WindowRequest
from weirhouse.model.schema import FACTS, widen_model
from weirhouse.operators.profile import with_labels
from weirhouse.reports import trends
from weirhouse.silver.exports import daily_stock_counts
from weirhouse.sources import storage
from weirhouse.sources.raw import raw_tables
from weirhouse.sources.scratch import scratch_folder, stage
from weirhouse.sources.tables import Tables, union_by_name

DATABASE_URL_CONFIG_KEY = "spark.weirhouse.database.url"

YEAR_END = date(2024, 12, 31)
MID_YEAR = date(2025, 6, 29)

# A year-end close, a mid-year batch, and a rerun of that batch, which must be idempotent.
CLOSING_BATCHES = tuple(
    WindowRequest("full", as_of) for as_of in (YEAR_END, MID_YEAR, MID_YEAR)
)

# Daily, weekly, monthly and full loads that all end on the same day.
OVERLAPPING_BATCHES = tuple(
    WindowRequest(name, MID_YEAR)
    for name in ("today", "last7", "last30", "last7", "full")
)
