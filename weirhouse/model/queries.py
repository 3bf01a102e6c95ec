"""Queries that run the model job and its checks on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from weirhouse.gold.view import (
    build_gold_tables,
    resolve_window,
    materialize_shared_silver,
)
from weirhouse.gold.window import WindowRequest
from weirhouse.model.schema import MODEL
from weirhouse.operators.profile import profile_tables
from weirhouse.session import map_concurrently
from weirhouse.silver.view import silver_tables
from weirhouse.sources.lake import scratch_lake
from weirhouse.sources.tables import create_local_dataframe
