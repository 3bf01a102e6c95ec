"""Reconcile order exports with parsed invoices to find overlaps, gaps and mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from weirhouse.functions.money import TOTAL_TYPE, sum_amounts_or_zero
from weirhouse.silver.invoices import PAGE_KEY, latest_invoice_per_order
from weirhouse.sources.tables import Tables, union_by_name


def channel_coverage(silver: Tables) -> DataFrame:
    """Find orders that are double-counted in or missing from the unified sales table, with the affected amounts.

    'both_channels' is an online order that also has an invoice, 'invoice_missing' an offline order
    without one, and 'header_missing' an order found only in lines or invoices. The three sources
    are unioned and aggregated once to avoid two outer joins.
    """
    order_records = union_by_name(
        [
            silver["salesorderheader"].select("salesorderid", "onlineorderflag"),
            silver["salesorderdetail"].select("salesorderid", "row_no", "line_total"),
            silver["invoice_header"].select("salesorderid", "source_page"),
        ]
    )
    orders = order_records.groupBy("salesorderid").agg(
        bool_or("onlineorderflag").alias("is_online"),
        count("source_page").alias("page_count"),
        count("row_no").alias("export_lines"),
        sum_amounts_or_zero("line_total").alias("export_value"),
    )
    is_online = col("is_online")
    has_invoice = col("page_count") > 0
    finding = (
        when(is_online.isNull(), "header_missing")
        .when(is_online & has_invoice, "both_channels")
        .when(~is_online & ~has_invoice, "invoice_missing")
    )
    findings = orders.select(
        "salesorderid",
        finding.alias("finding"),
        "page_count",
        "export_lines",
        "export_value",
    )
    return findings.dropna(subset=["salesorderid", "finding"])


def invoice_reconciliation(silver: Tables) -> DataFrame:
    """Reconcile line counts and amounts of each order's latest invoice with its printed totals and the exports."""
    parsed_totals = (
        silver["invoice_line"]
        .groupBy(*PAGE_KEY)
        .agg(
            count("*").alias("parsed_lines"), F.sum("line_total").alias("parsed_value")
        )
    )
    export_counts = (
        silver["salesorderdetail"]
        .groupBy("salesorderid")
        .agg(count("*").alias("export_lines"))
    )
    invoices = (
        latest_invoice_per_order(
            silver["invoice_header"].join(parsed_totals, list(PAGE_KEY), "left")
        )
        .join(export_counts, "salesorderid", "left")
        .join(
            silver["salesorderheader"].select("salesorderid", "totaldue"),
            "salesorderid",
            "left",
        )
        .fillna(0, ["parsed_lines", "parsed_value", "export_lines"])
    )
    return invoices.select(
        "salesorderid",
        "truncated_flag",
        "parsed_lines",
        col("parsed_value").cast(TOTAL_TYPE),
        (col("subtotal") - col("parsed_value"))
        .cast(TOTAL_TYPE)
        .alias("unlisted_value"),
        "export_lines",
        (col("export_lines") - col("parsed_lines")).alias("lost_lines"),
        (col("total_due") - col("totaldue")).cast(TOTAL_TYPE).alias("total_gap"),
    )
