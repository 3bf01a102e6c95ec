"""Invoicing helpers that read raw exports as trimmed strings and deduplicate to the last row per key."""

from pyspark.sql import Column, DataFrame

from weirhouse.errors import MissingInputError
from weirhouse.functions.cells import as_integer
from weirhouse.functions.text import first_non_blank
from weirhouse.operators.dedupe import last_per_key
from weirhouse.sources.raw import normalize_headers
from weirhouse.sources.tables import Tables

# Alternative header names accepted for each column, by table.
HEADER_ALIASES = {
    "salesorderheader": {"salesorderid": ("orderid",)},
    "salesorderdetail": {
        "salesorderid": ("orderid",),
        "orderqty": ("quantity",),
        "unitpricediscount": ("discount",),
    },
    "salescustomer": {"customerid": ("id",)},
    "salesterritory": {"territoryid": ("id",)},
    "product": {
        "productid": ("id",),
        "name": ("productname", "product"),
        "productnumber": ("sku",),
        "listprice": ("price",),
        "productsubcategoryid": ("subcategoryid",),
    },
    "productsubcategory": {"productsubcategoryid": ("id",)},
    "productcategory": {"productcategoryid": ("id",)},
}


def select_trimmed_columns(
    raw: Tables, table: str, *columns: str, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Select ``row_no`` and the given columns, trimmed and with nulls replaced by ''. 'N/A' is not treated as null.

    Each column takes the first non-blank value among its name and aliases, ignoring spaces and
    underscores in headers. ``optional`` columns missing from the export are omitted.
    """
    export_df = normalize_headers(raw[table])
    headers = {
        header.replace(" ", "").replace("_", ""): header for header in export_df.columns
    }

    def find_source_columns(column: str) -> list[Column]:
        names = (column, *HEADER_ALIASES[table].get(column, ()))
        return [export_df[headers[name]] for name in names if name in headers]

    source_columns = {
        column: find_source_columns(column) for column in (*columns, *optional)
    }
    if missing_columns := [column for column in columns if not source_columns[column]]:
        raise MissingInputError(
            f"export '{table}' lacks the columns {', '.join(missing_columns)}"
        )
    return export_df.select(
        "row_no",
        *[
            first_non_blank(*sources).alias(column)
            for column, sources in source_columns.items()
            if sources
        ],
    )


def cast_integers(df: DataFrame, *columns: str) -> DataFrame:
    """Cast ID columns to integers so that '7.0' joins to '7' and unparseable IDs match nothing."""
    return df.withColumns({name: as_integer(name) for name in columns})


def current(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the last exported row."""
    return last_per_key(df, [key], ["row_no"]).drop("row_no")
