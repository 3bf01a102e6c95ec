"""Build the catalog of sellable products with their marketing names."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, lower

from weirhouse.functions.text import hashtag, null_if_empty, short_name
from weirhouse.invoicing.cells import current, select_trimmed_columns, cast_integers
from weirhouse.model.schema import UNKNOWN
from weirhouse.operators.joins import lookup_join
from weirhouse.sources.scratch import stage
from weirhouse.sources.tables import ObservedTable, Tables

log = logging.getLogger(__name__)

# Lowercased flag values that mark a product as a finished good.
FINISHED_FLAG_VALUES = ("true", "1", "yes")


def build_catalog(raw: Tables, keep_unsellable: bool = False) -> ObservedTable:
    """Return one row per sellable product record that has a name, plus ``kept`` and ``skipped`` row counts.

    A sellable product is a finished good with a named subcategory; ``keep_unsellable`` skips both checks.
    """

    def build_hierarchy_lookup(
        table: str, name_alias: str, *id_columns: str
    ) -> DataFrame:
        df = current(
            cast_integers(
                select_trimmed_columns(raw, table, "name", *id_columns), *id_columns
            ),
            id_columns[0],
        )
        return df.select(*id_columns, null_if_empty("name").alias(name_alias))

    subcategories = build_hierarchy_lookup(
        "productsubcategory", "subcategory", "productsubcategoryid", "productcategoryid"
    )
    categories = build_hierarchy_lookup(
        "productcategory", "category", "productcategoryid"
    )
    products = select_trimmed_columns(
        raw, "product", "name", "finishedgoodsflag", "productsubcategoryid"
    )
    products = lookup_join(
        cast_integers(products, "productsubcategoryid"),
        subcategories,
        "productsubcategoryid",
    )
    products = lookup_join(products, categories, "productcategoryid").fillna(
        UNKNOWN, ["category"]
    )

    is_sellable = col("subcategory").isNotNull() & lower("finishedgoodsflag").isin(
        *FINISHED_FLAG_VALUES
    )
    is_kept = (col("name") != "") & (is_sellable | lit(keep_unsellable))
    flagged_df = products.select(
        "row_no", "name", "category", "subcategory", is_kept.alias("is_kept")
    )
    flagged_df, counts = stage(
        flagged_df, kept=count_if("is_kept"), skipped=count_if(~col("is_kept"))
    )
    log.info("catalogue: %s", counts)
    catalog = flagged_df.where("is_kept").select(
        "row_no",
        "name",
        "category",
        coalesce("subcategory", lit(UNKNOWN)).alias("subcategory"),
        short_name("name").alias("short_name"),
        hashtag(coalesce("subcategory", "category")).alias("hashtag"),
    )
    return ObservedTable(catalog, counts)
