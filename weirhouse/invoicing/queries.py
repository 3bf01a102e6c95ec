"""Invoice and product catalogue queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.invoicing import assemble, catalog, parties, printing
from weirhouse.sources.lake import scratch_layer
from weirhouse.sources.raw import raw_tables


def invoice_assemble(
    spark: SparkSession, data_dir: str, flag: str = assemble.OFFLINE_FLAG
) -> DataFrame:
    """Write and return one nested invoice, with priced line items, per offline order row."""
    target = scratch_layer(spark, "invoicing")
    assemble.write_invoices(raw_tables(spark, data_dir), target, flag)
    return target["invoices"]


def invoice_print_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted line items of each single-page invoice."""
    return printing.render_lines(raw_tables(spark, data_dir))


def invoice_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rendered page text of each invoice."""
    return printing.render_pages(raw_tables(spark, data_dir))


def invoice_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rendered pages and parse them back to show which order values reach the sales data."""
    target = scratch_layer(spark, "printing")
    target.write(
        "pages", printing.render_pages(raw_tables(spark, data_dir), addressed=False)
    )
    return printing.parse_rendered_pages(target["pages"]).select(
        "row_no",
        "salesorderid",
        "po",
        "order_date",
        "due_date",
        "ship_date",
        "territory",
        "customer_id",
        "customer_account",
        "subtotal",
        "tax",
        "freight",
        "total_due",
        "truncated_flag",
        "line_item_count",
        "items_total",
    )


def invoice_bill_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addressee, address, carrier and salesperson of each invoice."""
    return parties.bill_to(raw_tables(spark, data_dir))


def address_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the printable lines of each staged address."""
    return parties.build_address_blocks(raw_tables(spark, data_dir)["source_files"])


def product_catalog(
    spark: SparkSession, data_dir: str, keep_unsellable: bool = False
) -> DataFrame:
    """Return products with category, subcategory, short name and hashtag (sellable products only by default)."""
    return catalog.build_catalog(raw_tables(spark, data_dir), keep_unsellable).table
