"""Find products with ambiguous product numbers or names, which invoices and tweets are matched on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from weirhouse.functions.text import normalize_product_name
from weirhouse.operators.graph import connected_components
from weirhouse.operators.joins import lookup_join
from weirhouse.sources.scratch import stage


def identity_groups(products: DataFrame) -> DataFrame:
    """Group products that share a number or name, directly or transitively.

    Returns each product with its group id (the minimum product id) and group size. Each product is
    linked only to the minimum id with the same number or name. This yields the same connected
    components as linking all pairs, with at most two edges per product.
    """
    labels = array("productnumber", normalize_product_name("name")).alias("labels")
    nodes = stage(
        products.select(col("productid").alias("node"), labels).dropna()
    ).table
    node_labels = nodes.select(
        "node", posexplode("labels").alias("kind", "label")
    ).dropna()
    min_nodes = node_labels.groupBy("kind", "label").agg(F.min("node").alias("lowest"))
    components = connected_components(
        lookup_join(node_labels, min_nodes, "kind", "label").select("node", "lowest")
    )

    sizes = components.groupBy(col("component").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = nodes.join(components, "node", "left").select(
        col("node").alias("product_id"), coalesce("component", "node").alias("group_id")
    )
    return (
        lookup_join(grouped, sizes, "group_id")
        .fillna(1, ["group_size"])
        .select("product_id", "group_id", "group_size")
    )
