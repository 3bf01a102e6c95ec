"""Parse invoice headers and line items from extracted page text (one invoice per page)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    instr,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from weirhouse.functions.dates import parse_date
from weirhouse.functions.money import AMOUNT_TYPE, strip_thousands_separators
from weirhouse.functions.text import WORD_CHARACTER, first_match, strip
from weirhouse.operators.dedupe import KeepFirst, first_per_key, last_per_key

PAGE_KEY = ("source_file", "source_page")

# Invoice template text: item table delimiters and field labels.
ITEM_TABLE_START = "Product No."
ITEM_TABLE_END = "Subtotal"
TRUNCATION_MARKER = "additional line items truncated"
DATE_LABELS = {
    "order_date": "Order date:",
    "due_date": "Due date:",
    "ship_date": "Ship date:",
}
TEXT_LABELS = {
    "ship_via": "Ship via:",
    "territory": "Territory:",
    "salesperson": "Salesperson:",
}
AMOUNT_LABELS = {
    "subtotal": "Subtotal",
    "tax": rf"Tax(?<!{WORD_CHARACTER}Tax)",
    "freight": "Freight",
    "total_due": "Total Due",
}
INVOICE_NUMBER_PATTERN = r"Invoice #:\s*+SO([0-9]+)"
PURCHASE_ORDER_PATTERN = r"PO #:\s*+(\S+)"
CUSTOMER_PATTERN = r"Customer #([0-9]++)\s*+\(Acct\s*([^)]++)\)"
DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
AMOUNT_PATTERN = r"\$([0-9,]++\.[0-9]++)"

# Matches the fields after the product name: product number, quantity, unit price, discount and line total.
# It only starts matching at the end of a word and never backtracks, so it stays fast on long free-text lines.
_ITEM_FIELDS_PATTERN = rf"(?U)\s(?<=\S\s)\s*+(\S++)\s++([0-9]++)\s++{AMOUNT_PATTERN}\s++(-|[0-9]++%)\s++{AMOUNT_PATTERN}\s*+\z"

# Header fields copied to each of an invoice's sales lines.
_SALE_FIELDS = ("order_date", "ship_date", "customer_id", "truncated_flag")


def invoice_pages(pages: DataFrame) -> DataFrame:
    """Filter to pages with an invoice number, dropping cover pages, quotes and blank pages."""
    return pages.where(col("text").rlike(f"(?U){INVOICE_NUMBER_PATTERN}")).select(
        "source_file",
        col("page_no").alias("source_page"),
        first_match("text", INVOICE_NUMBER_PATTERN)
        .try_cast("bigint")
        .alias("salesorderid"),
        "text",
    )


def parse_invoices(
    pages: DataFrame, keep_first: KeepFirst = first_per_key
) -> DataFrame:
    """Parse each invoice page into header fields and ``items``, dropping duplicate pages but keeping reissues."""
    fields = (
        "po",
        *DATE_LABELS,
        *TEXT_LABELS,
        *AMOUNT_LABELS,
        "truncated_flag",
        "customer_id",
        "customer_account",
    )
    return _deduplicate_pages(invoice_pages(pages), keep_first).select(
        *PAGE_KEY,
        "salesorderid",
        *[_extract_header_field(name).alias(name) for name in fields],
        _extract_items().alias("items"),
    )


def extract_headers(parsed_invoices: DataFrame) -> DataFrame:
    """Return one header row per parsed invoice."""
    return parsed_invoices.withColumn(
        "line_item_count", size("items").cast("bigint")
    ).drop("items")


def extract_lines(parsed_invoices: DataFrame) -> DataFrame:
    """Explode parsed invoices into one row per line item, numbered within each page."""
    return _explode_items(
        parsed_invoices.select(*PAGE_KEY, "salesorderid", "items"), col("items")
    )


def invoice_headers(
    pages: DataFrame, keep_first: KeepFirst = first_per_key
) -> DataFrame:
    """Parse invoice headers directly from raw pages."""
    return extract_headers(parse_invoices(pages, keep_first))


def invoice_lines(pages: DataFrame, keep_first: KeepFirst = first_per_key) -> DataFrame:
    """Parse line items directly from raw pages, ignoring any other text."""
    return _explode_items(
        _deduplicate_pages(invoice_pages(pages), keep_first), _extract_items()
    )


def latest_invoice_per_order(
    invoices: DataFrame, keep_first: KeepFirst = first_per_key
) -> DataFrame:
    """Return the latest invoice page or header for each order; it supersedes earlier versions."""
    return last_per_key(
        invoices.where(col("salesorderid").isNotNull()),
        ["salesorderid"],
        PAGE_KEY,
        keep_first,
    )


def current_items(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the parsed lines of each order's latest invoice, joined with its dates and customer."""
    return lines.join(
        latest_invoice_per_order(headers).select(*PAGE_KEY, *_SALE_FIELDS),
        list(PAGE_KEY),
    )


def parse_items(invoices: DataFrame) -> DataFrame:
    """Parse the given invoice pages into the ``current_items`` format in a single pass, without a join."""
    return _explode_items(
        invoices.withColumns(
            {name: _extract_header_field(name) for name in _SALE_FIELDS}
        ),
        _extract_items(),
    )


def _deduplicate_pages(
    invoices: DataFrame, keep_first: KeepFirst = first_per_key
) -> DataFrame:
    return keep_first(invoices, PAGE_KEY, ["salesorderid"])


def _extract_header_field(name: str) -> Column:
    """Extract a header field. Labels match anywhere, because text extraction merges the page's two columns."""
    if name in DATE_LABELS:
        return parse_date(
            first_match("text", rf"{DATE_LABELS[name]}\s*+{DATE_PATTERN}")
        )
    if name in TEXT_LABELS:
        return strip(first_match("text", rf"{TEXT_LABELS[name]}\s*([^\n]+)"))
    if name in AMOUNT_LABELS:
        return _parse_amount(
            first_match("text", rf"{AMOUNT_LABELS[name]}\s++{AMOUNT_PATTERN}")
        )
    if name == "po":
        return first_match("text", PURCHASE_ORDER_PATTERN)
    if name == "customer_id":
        return first_match("text", CUSTOMER_PATTERN, 1).try_cast("bigint")
    if name == "customer_account":
        return strip(first_match("text", CUSTOMER_PATTERN, 2))
    if name == "truncated_flag":
        return col("text").contains(TRUNCATION_MARKER)
    raise ValueError(f"invoices have no header field '{name}'")


def _extract_items() -> Column:
    """Extract a page's line items, each as an array of six fields.

    The item table runs from its header to the totals, or to the end of the page if there are none. Lines never
    contain a newline, so using it as the delimiter for matched fields validates and splits a line in one pass.
    """

    def is_marker_line(line: Column) -> Column:
        return line.contains(ITEM_TABLE_START) | line.contains(TRUNCATION_MARKER)

    def split_fields(line: Column) -> Column:
        return split(
            regexp_replace(line, _ITEM_FIELDS_PATTERN, "\n$1\n$2\n$3\n$4\n$5"), "\n"
        )

    start = instr("text", ITEM_TABLE_START)
    table_text = when(
        start > 0, substring_index(substr("text", start), f"\n{ITEM_TABLE_END}", 1)
    ).otherwise("")
    lines = F.filter(split(table_text, "\n"), lambda line: ~is_marker_line(line))
    return F.filter(transform(lines, split_fields), lambda fields: size(fields) > 1)


def _explode_items(invoices: DataFrame, items: Column) -> DataFrame:
    passthrough_columns = [
        column for column in invoices.columns if column not in ("text", "items")
    ]
    name, number, quantity, price, discount, total = (
        get("fields", index) for index in range(6)
    )
    return invoices.select(
        *passthrough_columns, posexplode(items).alias("index", "fields")
    ).select(
        *passthrough_columns,
        (col("index") + 1).cast("bigint").alias("line_no"),
        strip(name).alias("product_name"),
        number.alias("product_number"),
        quantity.try_cast("bigint").alias("qty"),
        _parse_amount(price).alias("unit_price"),
        _parse_percent(discount).alias("disc_pct"),
        _parse_amount(total).alias("line_total"),
    )


def _parse_amount(amount: Column) -> Column:
    return strip_thousands_separators(amount).try_cast(AMOUNT_TYPE)


def _parse_percent(percent: Column) -> Column:
    return (
        when(percent == "-", "0")
        .otherwise(replace(percent, lit("%"), lit("e-2")))
        .try_cast(AMOUNT_TYPE)
    )
