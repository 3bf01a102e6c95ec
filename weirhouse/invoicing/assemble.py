"""Assemble invoices from the raw order exports. All join keys except territory IDs are compared as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    lower,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from weirhouse.errors import MissingInputError
from weirhouse.functions.cells import as_amount
from weirhouse.functions.dates import parse_date
from weirhouse.functions.money import line_total, strip_thousands_separators
from weirhouse.functions.text import empty_if_null
from weirhouse.invoicing.cells import current, select_trimmed_columns, cast_integers
from weirhouse.operators.joins import lookup_join
from weirhouse.sources.lake import JobReport, Layer
from weirhouse.sources.tables import Tables, union_by_name

OFFLINE_FLAG = "false"
LINE_FIELDS = ("name", "number", "qty", "unit", "discount", "line_total")

# Invoice date and total fields, mapped to their source columns in the order header.
_DATE_COLUMNS = {
    "order_date": "orderdate",
    "due_date": "duedate",
    "ship_date": "shipdate",
}
_TOTAL_COLUMNS = {
    "subtotal": "subtotal",
    "tax": "taxamt",
    "freight": "freight",
    "total": "totaldue",
}


def select_invoice_orders(
    raw: Tables, *columns: str, flag: str = OFFLINE_FLAG
) -> DataFrame:
    """Select columns from order headers whose online flag is ``flag``. Each row is an invoice, including duplicates."""
    headers = select_trimmed_columns(
        raw, "salesorderheader", "onlineorderflag", *columns
    )
    return headers.where(lower("onlineorderflag") == flag.strip().lower()).drop(
        "onlineorderflag"
    )


def select_order_lines(raw: Tables) -> DataFrame:
    """Select the order lines before pricing, including duplicates."""
    columns = (
        "salesorderid",
        "productid",
        "orderqty",
        "unitprice",
        "unitpricediscount",
    )
    return select_trimmed_columns(
        raw, "salesorderdetail", *columns, optional=("linetotal",)
    )


def with_line_pricing(lines: DataFrame, raw: Tables) -> DataFrame:
    """Add the invoice line fields. An unparseable price defaults to the list price; other numbers default to 0.

    The line total is computed unless the export provides one.
    """
    products = current(
        select_trimmed_columns(
            raw, "product", "productid", "name", "productnumber", "listprice"
        ),
        "productid",
    )
    joined_df = lookup_join(lines, _cast_amounts(products, "listprice"), "productid")
    source_total_columns = [name for name in lines.columns if name == "linetotal"]
    enriched_df = _cast_amounts(
        joined_df, "orderqty", "unitprice", "unitpricediscount", *source_total_columns
    ).withColumns(
        {
            "name": coalesce("name", concat(lit("Product "), "productid")),
            "number": coalesce("productnumber", "productid"),
            "qty": zeroifnull("orderqty").cast("bigint"),
            "unit": coalesce("unitprice", "listprice", lit(0)),
            "discount": zeroifnull("unitpricediscount"),
        }
    )
    computed_total = line_total(col("qty"), col("unit"), col("discount"))
    return enriched_df.withColumn(
        "line_total", coalesce(*source_total_columns, computed_total)
    )


def build_invoice_headers(raw: Tables, flag: str = OFFLINE_FLAG) -> DataFrame:
    """Build invoice headers with the order number, purchase order, dates, territory and totals."""
    columns = (
        "salesorderid",
        "purchaseordernumber",
        "territoryid",
        *_DATE_COLUMNS.values(),
        *_TOTAL_COLUMNS.values(),
    )
    orders = _cast_amounts(
        select_invoice_orders(raw, *columns, flag=flag), *_TOTAL_COLUMNS.values()
    )
    territories = cast_integers(
        select_trimmed_columns(raw, "salesterritory", "territoryid", "name"),
        "territoryid",
    )
    return lookup_join(
        cast_integers(orders, "territoryid"),
        current(territories, "territoryid"),
        "territoryid",
    ).select(
        "row_no",
        "salesorderid",
        col("purchaseordernumber").alias("po"),
        *[
            parse_date(col(column)).alias(name)
            for name, column in _DATE_COLUMNS.items()
        ],
        empty_if_null("name").alias("territory"),
        *[zeroifnull(column).alias(name) for name, column in _TOTAL_COLUMNS.items()],
    )


def assemble_invoices(raw: Tables, flag: str = OFFLINE_FLAG) -> DataFrame:
    """Build one nested invoice per header row, with its lines sorted in export order.

    All lines of an invoice must fit in a single row. For orders that may be too large,
    ``build_flat_invoices`` returns the same data as a flat table.
    """
    numbered_line = struct("row_no", struct(*LINE_FIELDS).alias("line"))
    headers = build_invoice_headers(raw, flag)
    invoiced_lines = lookup_join(
        select_order_lines(raw),
        headers.select("salesorderid").distinct(),
        "salesorderid",
        how="left_semi",
    )
    lines = with_line_pricing(invoiced_lines, raw)
    lines_by_order = lines.groupBy("salesorderid").agg(
        sort_array(collect_list(numbered_line))["line"].alias("lines")
    )
    invoices = lookup_join(headers, lines_by_order, "salesorderid")
    return invoices.select(*headers.columns, coalesce("lines", array()).alias("lines"))


def build_flat_invoices(raw: Tables, flag: str = OFFLINE_FLAG) -> DataFrame:
    """Build one row per invoice line, with its ``line_row_no``. An invoice without lines still gets one row."""
    lines = with_line_pricing(select_order_lines(raw), raw).select(
        "salesorderid", col("row_no").alias("line_row_no"), *LINE_FIELDS
    )
    headers = build_invoice_headers(raw, flag)
    # Spark cannot split a skewed order on the nullable side of an outer join, so union invoices without lines separately.
    headers_without_lines = headers.join(
        select_order_lines(raw).select("salesorderid").distinct(),
        "salesorderid",
        "left_anti",
    )
    return union_by_name(
        [
            lookup_join(lines, headers, "salesorderid", how="inner"),
            headers_without_lines,
        ]
    )


def write_invoices(
    raw: Tables, target: Layer, flag: str = OFFLINE_FLAG, flat: bool = False
) -> JobReport:
    """Write nested or ``flat`` invoices to the ``invoices`` table. Raise if no order matches ``flag``."""
    if select_invoice_orders(raw, flag=flag).isEmpty():
        raise MissingInputError(
            f"no order in 'salesorderheader' has onlineorderflag '{flag}'"
        )
    if flat:
        return {
            "invoices": target.write(
                "invoices", build_flat_invoices(raw, flag), lines=count("line_row_no")
            )
        }
    return {
        "invoices": target.write(
            "invoices", assemble_invoices(raw, flag), lines=F.sum(size("lines"))
        )
    }


def _cast_amounts(df: DataFrame, *columns: str) -> DataFrame:
    stripped_df = df.withColumns(
        {name: strip_thousands_separators(name) for name in columns}
    )
    return stripped_df.withColumns({name: as_amount(name) for name in columns})
