"""Build offline invoices from a staging directory of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirhouse.ingest.orders import (
    CHANNEL_BY_FLAG,
    HEADER_TABLE,
    RELATED_TABLES,
    split_by_channel,
)
from weirhouse.ingest.staging import read_staged_exports
from weirhouse.invoicing.assemble import OFFLINE_FLAG, write_invoices
from weirhouse.session import map_concurrently
from weirhouse.sources.csv_files import string_schema
from weirhouse.sources.lake import Layer
from weirhouse.sources.tables import create_local_dataframe

# Columns that invoicing requires from exports that may be empty.
_COLUMNS = {
    "salesorderdetail": (
        "salesorderid",
        "productid",
        "orderqty",
        "unitprice",
        "unitpricediscount",
    ),
    "salesterritory": ("territoryid", "name"),
    "product": ("productid", "name", "productnumber", "listprice"),
}


def invoices_from_staging(
    spark: SparkSession,
    export_dir: str,
    target_dir: str | None = None,
    timestamp: str | None = None,
) -> DataFrame:
    """Split the latest exports by channel, build invoices for the offline channel, and return the written table.

    The split is written to ``channels`` and the output of ``build_flat_invoices`` to ``invoicing``, both
    under ``target_dir`` (default: ``export_dir``). The order detail and territory exports are optional.
    """
    staged = read_staged_exports(spark, export_dir)
    target_dir = target_dir or export_dir
    optional_tables = [
        name for name in (*RELATED_TABLES, "salesterritory") if name in staged
    ]
    exports = map_concurrently(
        staged.__getitem__, [HEADER_TABLE, "product", *optional_tables]
    )
    # An empty file has no header row, so its only column is row_no.
    exports = {
        name: df
        for name, df in exports.items()
        if name == HEADER_TABLE or df.columns != ["row_no"]
    }
    raw = {
        name: create_local_dataframe(
            spark, [], string_schema(cols).add("row_no", "long")
        )
        for name, cols in _COLUMNS.items()
    }
    raw |= exports
    for name, result in split_by_channel(
        exports, f"{target_dir}/channels", timestamp
    ).items():
        raw[name] = result.table.where(col("channel") == CHANNEL_BY_FLAG[OFFLINE_FLAG])
    target = Layer(spark, f"{target_dir}/invoicing")
    write_invoices(raw, target, flat=True)
    return target["invoices"]
