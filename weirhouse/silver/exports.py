"""Convert string-only database exports into typed tables, deduplicated by natural key."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from weirhouse.errors import MissingInputError
from weirhouse.functions.cells import CELL_RULES
from weirhouse.functions.money import line_total
from weirhouse.operators.dedupe import KeepFirst, first_per_key
from weirhouse.sources.raw import normalize_headers


@dataclass(frozen=True)
class ExportSpec:
    """Schema of an export: its natural key and the parsing rule for each column loaded into silver."""

    source: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()


# Export specs keyed by silver table name.
EXPORTS = {
    "salesorderheader": ExportSpec(
        source="salesorderheader",
        key=("salesorderid",),
        columns={
            "salesorderid": "integer",
            "orderdate": "time",
            "duedate": "time",
            "shipdate": "time",
            "onlineorderflag": "flag",
            "customerid": "integer",
            "salespersonid": "integer",
            "territoryid": "integer",
            "subtotal": "amount",
            "taxamt": "amount",
            "freight": "amount",
            "totaldue": "amount",
        },
    ),
    "salesorderdetail": ExportSpec(
        source="salesorderdetail",
        key=("salesorderdetailid",),
        columns={
            "salesorderdetailid": "integer",
            "salesorderid": "integer",
            "orderqty": "integer",
            "productid": "integer",
            "unitprice": "amount",
            "unitpricediscount": "amount",
        },
    ),
    "customer": ExportSpec(
        source="salescustomer",
        key=("customerid",),
        columns={
            "customerid": "integer",
            "personid": "integer",
            "storeid": "integer",
            "territoryid": "integer",
        },
    ),
    "product": ExportSpec(
        source="product",
        key=("productid",),
        columns={
            "productid": "integer",
            "name": "text",
            "productnumber": "text",
            "color": "text",
            "size": "text",
            "standardcost": "amount",
            "listprice": "amount",
            "productsubcategoryid": "integer",
        },
    ),
    "productsubcategory": ExportSpec(
        source="productsubcategory",
        key=("productsubcategoryid",),
        columns={
            "productsubcategoryid": "integer",
            "productcategoryid": "integer",
            "name": "text",
        },
    ),
    "productcategory": ExportSpec(
        source="productcategory",
        key=("productcategoryid",),
        columns={"productcategoryid": "integer", "name": "text"},
    ),
    "salesterritory": ExportSpec(
        source="salesterritory",
        key=("territoryid",),
        columns={
            "territoryid": "integer",
            "name": "text",
            "countryregioncode": "text",
            "territorygroup": "text",
        },
        optional=("name", "countryregioncode", "territorygroup"),
    ),
    "productinventory": ExportSpec(
        source="productinventory",
        key=("productid", "locationid"),
        columns={
            "productid": "integer",
            "locationid": "integer",
            "quantity": "integer",
            "modifieddate": "time",
        },
    ),
    "location": ExportSpec(
        source="stocklocation",
        key=("locationid",),
        columns={"locationid": "integer", "name": "text", "costrate": "amount"},
    ),
}


def select_export_columns(raw_df: DataFrame, spec: ExportSpec) -> DataFrame:
    """Select the columns in ``spec`` plus ``row_no``, without casting.

    Column matching ignores case and surrounding whitespace. Missing optional columns are filled with null.
    """
    raw_df = normalize_headers(raw_df)
    expected = [*spec.columns, "row_no"]
    present = set(raw_df.columns)
    if missing := [
        name for name in expected if name not in present and name not in spec.optional
    ]:
        raise MissingInputError(
            f"export '{spec.source}' lacks the columns {', '.join(missing)}"
        )
    return raw_df.select(
        *[
            name if name in present else lit(None).cast("string").alias(name)
            for name in expected
        ]
    )


def cast_columns(df: DataFrame, spec: ExportSpec, columns: Iterable[str]) -> DataFrame:
    """Cast the given string ``columns`` using the parsing rules in ``spec``."""
    return df.withColumns(
        {name: CELL_RULES[spec.columns[name]](name) for name in columns}
    )


def parse_export(raw_df: DataFrame, spec: ExportSpec) -> DataFrame:
    """Select and cast an export's columns without deduplicating."""
    return cast_columns(select_export_columns(raw_df, spec), spec, spec.columns)


def clean_export(
    table_name: str, raw_df: DataFrame, keep_first: KeepFirst = first_per_key
) -> DataFrame:
    """Build the silver table ``table_name``, keeping the entire first exported row for each parsed key.

    Only the key is cast before the shuffle. The other columns are parsed after deduplication, on
    fewer rows and in evenly sized tasks, even if the export file is not splittable.
    """
    spec = EXPORTS[table_name]
    deduplicated = keep_first(
        cast_columns(select_export_columns(raw_df, spec), spec, spec.key),
        spec.key,
        ["row_no"],
    )
    parsed = cast_columns(
        deduplicated,
        spec,
        [column for column in spec.columns if column not in spec.key],
    )
    return _with_line_totals(parsed) if table_name == "salesorderdetail" else parsed


def daily_stock_counts(raw_df: DataFrame) -> DataFrame:
    """Return the first stock count per product, location and day, preserving recounts on other days."""
    spec = EXPORTS["productinventory"]
    parsed = parse_export(raw_df, spec).dropna(subset=[*spec.key, "modifieddate"])
    with_day = parsed.withColumn("day", col("modifieddate").cast("date"))
    return first_per_key(with_day, [*spec.key, "day"], ["row_no"]).drop("day")


def _with_line_totals(order_lines: DataFrame) -> DataFrame:
    """Add ``line_total`` to typed order lines, treating a missing or unparseable discount as zero."""
    total = line_total(col("orderqty"), col("unitprice"), col("unitpricediscount"))
    return order_lines.withColumn(
        "unitpricediscount", zeroifnull("unitpricediscount")
    ).select(*EXPORTS["salesorderdetail"].columns, total.alias("line_total"), "row_no")
