"""Split the raw, untyped order export by channel and compute its date range."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, lit

from weirhouse.errors import MissingInputError
from weirhouse.functions.cells import as_time
from weirhouse.functions.text import normalize_label, map_label
from weirhouse.ingest.extract import current_stamp
from weirhouse.operators.joins import lookup_join
from weirhouse.session import map_concurrently
from weirhouse.sources.csv_files import read_csv, write_csv
from weirhouse.sources.raw import normalize_headers
from weirhouse.sources.tables import ObservedTable, Tables

log = logging.getLogger(__name__)

HEADER_TABLE = "salesorderheader"
RELATED_TABLES = ("salesorderdetail", "salesorderheadersalesreason")
CHANNEL_FLAG = "onlineorderflag"

# Orders with any other flag value are not assigned to a channel.
CHANNEL_BY_FLAG = {"true": "online", "false": "offline"}

# Date range for tweet collection when no order has a parseable date.
FALLBACK_PERIOD = (date(2026, 6, 1), date(2026, 6, 19))


def split_by_channel(
    raw: Tables, export_dir: str, timestamp: str | None = None
) -> dict[str, ObservedTable]:
    """Write orders and their related rows as CSV to ``<export_dir>/<table>_<timestamp>/channel=<channel>``.

    A related row is written once per channel that has a header with its order ID, even if the header
    is duplicated. Return each table as read back from CSV, with its row count per channel.
    """
    timestamp = timestamp or current_stamp()
    headers = normalize_headers(raw[HEADER_TABLE])
    if CHANNEL_FLAG not in headers.columns:
        raise MissingInputError(f"'{HEADER_TABLE}' lacks the column {CHANNEL_FLAG}")
    headers = headers.withColumn(CHANNEL_FLAG, normalize_label(CHANNEL_FLAG)).where(
        col(CHANNEL_FLAG).isin(*CHANNEL_BY_FLAG)
    )
    output_tables = {
        HEADER_TABLE: headers.withColumn(
            "channel", map_label(CHANNEL_FLAG, CHANNEL_BY_FLAG)
        )
    }

    order_channels = (
        output_tables[HEADER_TABLE].select("salesorderid", "channel").distinct()
    )
    for name in RELATED_TABLES:
        if name in raw:
            related_df = normalize_headers(raw[name])
            output_tables[name] = lookup_join(
                related_df, order_channels, "salesorderid", how="inner"
            ).select(*related_df.columns, "channel")
        else:
            log.warning("related table %s is missing and is not split", name)

    def write_table(name: str) -> ObservedTable:
        df = output_tables[name]
        path = f"{export_dir}/{name}_{timestamp}"
        observation = Observation()
        count_exprs = [
            count_if(col("channel") == channel).alias(channel)
            for channel in CHANNEL_BY_FLAG.values()
        ]
        write_csv(df.observe(observation, *count_exprs), path, "channel")
        log.info("split %s: %s", name, observation.get)
        return ObservedTable(
            read_csv(df.sparkSession, path, df.schema), observation.get
        )

    return map_concurrently(write_table, output_tables)


def get_order_period(raw_headers: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest parseable order dates and the inclusive day count."""
    order_dates = normalize_headers(raw_headers).select(
        as_time("orderdate").cast("date").alias("day")
    )
    min_date, max_date = F.min("day"), F.max("day")
    return order_dates.agg(
        coalesce(min_date, lit(FALLBACK_PERIOD[0])).alias("start_date"),
        coalesce(max_date, lit(FALLBACK_PERIOD[1])).alias("end_date"),
        (datediff(max_date, min_date) + 1).cast("bigint").alias("n_days"),
    )
