"""Streaming loads for sales lines: offline sales from invoice pages, online sales from two export streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from weirhouse.operators.joins import lookup_join, filter_new_rows
from weirhouse.operators.profile import with_labels
from weirhouse.session import run_all
from weirhouse.silver.exports import (
    EXPORTS,
    clean_export,
    select_export_columns,
    cast_columns,
)
from weirhouse.silver.invoices import (
    PAGE_KEY,
    invoice_pages,
    latest_invoice_per_order,
    parse_items,
)
from weirhouse.silver.sales import offline_lines, online_lines
from weirhouse.sources.commits import Change
from weirhouse.sources.scratch import IterationCheckpoints
from weirhouse.sources.tables import Tables, union_by_name
from weirhouse.streaming.sink import StreamingLoad, build_key_range_filters

_LINE_SCHEMA = (
    "sales_line_id string, salesorderid bigint, salesorderdetailid bigint, order_date timestamp_ntz,"
    " ship_date timestamp_ntz, customer_id bigint, product_id bigint, product_number string, product_name string,"
    " order_qty bigint, unit_price decimal(18,4), unit_price_discount decimal(18,4), line_total decimal(18,4),"
    " channel string, source_type string, truncated_flag boolean"
)
_PAGE_SCHEMA = "source_file string, source_page bigint"


def _filter_to_batch_orders(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Filter existing rows to the orders in the batch. For a small batch, this is a scan with no shuffle."""
    in_range_df = existing_df.where(
        build_key_range_filters(batch_df, "salesorderid")["salesorderid"]
    )
    return lookup_join(
        in_range_df,
        batch_df.select("salesorderid").distinct(),
        "salesorderid",
        how="left_semi",
    )


class InvoiceSales(StreamingLoad):
    """Load offline sales lines from invoice pages that may arrive out of order, keeping each order's latest page.

    A reissued invoice appends its lines and records the page it supersedes instead of rewriting the
    lines table. Superseded lines are filtered out on read and permanently deleted by ``purge``.
    """

    SCHEMAS = {
        "pages": f"salesorderid bigint, {_PAGE_SCHEMA}, text string, supersedes struct<{_PAGE_SCHEMA}>",
        "lines": f"{_LINE_SCHEMA}, {_PAGE_SCHEMA}",
    }
    ORDER = {"pages": ["salesorderid"], "lines": ["order_date", "sales_line_id"]}

    def __init__(self, spark: SparkSession, root: str, products_df: DataFrame):
        super().__init__(spark, root)
        self._products = products_df

    def merge(self, batch_df: DataFrame, change: Change) -> None:
        incoming_df = invoice_pages(batch_df)
        page_key = struct(*PAGE_KEY)
        existing_df = latest_invoice_per_order(
            _filter_to_batch_orders(incoming_df, change.base["pages"])
        )
        existing_df = existing_df.select("salesorderid", page_key.alias("supersedes"))
        joined_df = latest_invoice_per_order(incoming_df).join(
            existing_df, "salesorderid", "left"
        )
        appended_pages = change.append(
            "pages",
            joined_df.where(isnull("supersedes") | (page_key > col("supersedes"))),
        )
        change.append(
            "lines", offline_lines(parse_items(appended_pages.table), self._products)
        )

    def lines(self) -> DataFrame:
        """Return the sales lines from the latest invoice loaded for each order."""
        return _get_current_lines(self.tables.current())

    def purge(self) -> None:
        """Rewrite the lines table to delete superseded lines. Only run this while the stream is stopped."""
        change = self.tables.begin()
        change.replace("lines", _get_current_lines(change.base))
        change.commit()


def _get_current_lines(tables: Tables) -> DataFrame:
    superseded_df = tables["pages"].select("supersedes.*").dropna()
    return tables["lines"].join(superseded_df, list(PAGE_KEY), "left_anti")


class OnlineSales(StreamingLoad):
    """Load online sales lines by joining order headers and order lines, either of which may arrive first.

    Unmatched lines are buffered in the ``waiting`` table, with no timeout, until their header arrives.
    For all other lines, only the ID is kept as deduplication state, since only the first row per key is used.
    """

    SCHEMAS = {
        "salesorderheader": (
            "salesorderid bigint, orderdate timestamp_ntz, shipdate timestamp_ntz, onlineorderflag boolean,"
            " customerid bigint"
        ),
        "salesorderdetail": "salesorderdetailid bigint",
        "waiting": (
            "salesorderdetailid bigint, salesorderid bigint, orderqty bigint, productid bigint,"
            " unitprice decimal(18,4), unitpricediscount decimal(18,4), line_total decimal(18,4)"
        ),
        "lines": _LINE_SCHEMA,
    }
    ORDER = {
        "salesorderheader": ["salesorderid"],
        "salesorderdetail": ["salesorderdetailid"],
        "lines": ["order_date", "sales_line_id"],
    }

    def __init__(self, spark: SparkSession, root: str, products_df: DataFrame):
        super().__init__(spark, root)
        self._products = products_df
        self._arrivals = IterationCheckpoints()

    @staticmethod
    def combine(headers_df: DataFrame, order_lines_df: DataFrame) -> DataFrame:
        """Union the two raw streams into one input for ``start``. Each source keeps its own offsets and read rate."""
        streams = {"salesorderheader": headers_df, "salesorderdetail": order_lines_df}
        return union_by_name(
            with_labels(select_export_columns(df, EXPORTS[name]), export=name)
            for name, df in streams.items()
        )

    def merge(self, batch_df: DataFrame, change: Change) -> None:
        """Join lines to headers, emitting each match exactly once, in the first batch where both are available."""

        def get_new_rows(export_name: str) -> DataFrame:
            """Return cleaned rows with unseen keys. Wrapping the key in a struct makes the comparison null-safe."""
            (key,), export = EXPORTS[export_name].key, EXPORTS[export_name]
            raw_df = batch_df.where(col("export") == export_name)
            existing_df = change.base[export_name].where(
                build_key_range_filters(cast_columns(raw_df, export, [key]), key)[key]
            )
            cleaned_df = clean_export(export_name, raw_df).withColumn(
                "identity", struct(key)
            )
            return filter_new_rows(
                cleaned_df,
                existing_df.select(struct(key).alias("identity")),
                "identity",
            )

        steps = {
            "headers": lambda: change.append(
                "salesorderheader", get_new_rows("salesorderheader")
            ).table,
            "lines": lambda: self._arrivals.stage(
                get_new_rows("salesorderdetail")
            ).table,
        }
        new_headers_df, new_lines_df = run_all(steps).values()
        headers_df = union_by_name(
            [
                new_headers_df,
                _filter_to_batch_orders(new_lines_df, change.base["salesorderheader"]),
            ]
        )
        candidates_df = union_by_name(
            [new_lines_df.dropna(subset="salesorderid"), change.base["waiting"]]
        )
        unmatched_df = lookup_join(
            candidates_df,
            headers_df.select("salesorderid"),
            "salesorderid",
            how="left_anti",
        )
        run_all(
            {
                "ids": lambda: change.append("salesorderdetail", new_lines_df),
                "waiting": lambda: change.replace("waiting", unmatched_df),
                "lines": lambda: change.append(
                    "lines", online_lines(headers_df, candidates_df, self._products)
                ),
            }
        )

    def lines(self) -> DataFrame:
        """Return the sales lines committed so far."""
        return self.tables.current()["lines"]
