"""Render each invoice as a single page of text in the layout that the invoice parser expects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    left,
    length,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from weirhouse.functions.money import format_discount, format_money, sum_amounts_or_zero
from weirhouse.functions.text import concat_non_empty, null_if_empty, empty_if_null
from weirhouse.invoicing.assemble import (
    OFFLINE_FLAG,
    select_order_lines,
    build_invoice_headers,
    select_invoice_orders,
    with_line_pricing,
)
from weirhouse.invoicing.parties import bill_to, format_customer_label
from weirhouse.operators.dedupe import top_n_per_key
from weirhouse.operators.joins import lookup_join
from weirhouse.silver.invoices import (
    DATE_LABELS,
    ITEM_TABLE_START,
    TEXT_LABELS,
    TRUNCATION_MARKER,
    extract_headers,
    extract_lines,
    parse_invoices,
)
from weirhouse.sources.scratch import stage
from weirhouse.sources.tables import Tables, union_by_name

# Page limits: maximum line items and maximum product name length.
LINES_PER_PAGE = 30
NAME_WIDTH = 38

# Static text for the line item table and the totals below it.
TABLE_HEADER = f"Product {ITEM_TABLE_START} Qty Unit Price Disc Line Total"
TRUNCATION_ROW = f"... {TRUNCATION_MARKER} ..."
TOTAL_LABELS = {
    "subtotal": "Subtotal",
    "tax": "Tax",
    "freight": "Freight",
    "total": "Total Due",
}


def render_lines(raw: Tables, flag: str = OFFLINE_FLAG) -> DataFrame:
    """Render each invoice's line items, adding a truncation row if they exceed the page limit.

    Only lines that fit on the page are shuffled and priced, which bounds the cost per order.
    """
    first_lines = top_n_per_key(
        select_order_lines(raw),
        ["salesorderid"],
        ["row_no"],
        LINES_PER_PAGE + 1,
        "line_no",
    )
    invoices = select_invoice_orders(raw, "salesorderid", flag=flag)
    lines = with_line_pricing(
        lookup_join(invoices, first_lines.drop("row_no"), "salesorderid", how="inner"),
        raw,
    )
    truncated_name = concat(
        left("name", lit(NAME_WIDTH - 1)), lit("\N{HORIZONTAL ELLIPSIS}")
    )
    item_text = concat_ws(
        " ",
        when(length("name") > NAME_WIDTH, truncated_name).otherwise(col("name")),
        "number",
        "qty",
        format_money(col("unit")),
        format_discount(col("discount")),
        empty_if_null(format_money(col("line_total"))),
    )
    rendered_line = when(col("line_no") > LINES_PER_PAGE, TRUNCATION_ROW).otherwise(
        item_text
    )
    return lines.select(
        "row_no", col("line_no").cast("bigint"), rendered_line.alias("printed")
    )


def render_pages(
    raw: Tables, flag: str = OFFLINE_FLAG, addressed: bool = True
) -> DataFrame:
    """Render each invoice page, returning ``row_no``, ``salesorderid`` and the full ``text``.

    The customer ID is always included. ``addressed`` adds the customer name and address, the carrier
    and the salesperson, which requires the customer export and the staged files.
    """

    def format_field(label: str, value: Column | str) -> Column:
        return concat(lit(f"{label} "), null_if_empty(value))

    sorted_lines = sort_array(collect_list(struct("line_no", "printed")))["printed"]
    items = (
        render_lines(raw, flag)
        .groupBy("row_no")
        .agg(array_join(sorted_lines, "\n").alias("items"))
    )
    customers = select_invoice_orders(raw, "customerid", "accountnumber", flag=flag)
    customer_id_label = format_customer_label()
    invoices = (
        build_invoice_headers(raw, flag)
        .join(customers, "row_no")
        .join(items, "row_no", "left")
    )
    invoices = invoices.join(bill_to(raw, flag), "row_no") if addressed else invoices
    text = concat_non_empty(
        "\n",
        lit("INVOICE"),
        concat(lit("Invoice #: SO"), "salesorderid"),
        format_field("PO #:", "po"),
        *[
            format_field(label, coalesce(col(name).cast("string"), lit("-")))
            for name, label in DATE_LABELS.items()
        ],
        lit("BILL TO"),
        *(
            [
                nullif("customer_label", customer_id_label),
                customer_id_label,
                array_join("bill_to", "\n"),
            ]
            if addressed
            else [customer_id_label]
        ),
        *[
            format_field(label, name)
            for name, label in TEXT_LABELS.items()
            if name in invoices.columns
        ],
        lit(TABLE_HEADER),
        col("items"),
        *[
            format_field(label, format_money(col(name)))
            for name, label in TOTAL_LABELS.items()
        ],
    )
    return invoices.select("row_no", "salesorderid", text.alias("text"))


def parse_rendered_pages(rendered_df: DataFrame) -> DataFrame:
    """Parse each rendered page, returning its ``row_no``, parsed header fields and ``items_total``."""
    pages = rendered_df.select(
        lit("printed").alias("source_file"), col("row_no").alias("page_no"), "text"
    )
    parsed_df = stage(parse_invoices(pages)).table
    amounts = union_by_name([parsed_df.select("source_page"), extract_lines(parsed_df)])
    totals = amounts.groupBy("source_page").agg(
        sum_amounts_or_zero("line_total").alias("items_total")
    )
    headers_with_totals = (
        extract_headers(parsed_df).join(totals, "source_page").drop("source_file")
    )
    return rendered_df.select("row_no").join(
        headers_with_totals.withColumnRenamed("source_page", "row_no"), "row_no", "left"
    )
