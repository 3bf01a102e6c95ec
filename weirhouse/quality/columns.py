"""Compute an exact profile of every gold table column to find uninformative columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, when

from weirhouse.functions.money import sum_counts_or_zero
from weirhouse.model.schema import KEY_SUFFIX, UNKNOWN, UNKNOWN_KEY
from weirhouse.operators.profile import with_labels, value_counts
from weirhouse.sources.tables import Tables, create_local_dataframe, union_by_name


def audit_columns(tables: Tables) -> DataFrame:
    """Return the row, null, distinct and Unknown counts of each column, and whether it is constant.

    All columns are unpivoted into a single table of value counts. This takes one scan per table and one
    evenly distributed shuffle, whereas a distinct count per column would copy each row once per column.
    """

    def count_table_values(name: str) -> DataFrame:
        df = tables[name]
        string_df = df.selectExpr(
            *[f"cast(`{column}` AS string)" for column in df.columns]
        )
        return with_labels(value_counts(string_df, df.columns), table_name=name)

    counts_df = union_by_name(map(count_table_values, tables))
    all_columns = [(name, column) for name in tables for column in tables[name].columns]
    columns_df = create_local_dataframe(
        counts_df.sparkSession, all_columns, "table_name string, column_name string"
    )
    unknown_value = when(
        col("column_name").endswith(KEY_SUFFIX), str(UNKNOWN_KEY)
    ).otherwise(UNKNOWN)
    profile = (
        union_by_name([columns_df, counts_df])
        .groupBy("table_name", "column_name")
        .agg(
            sum_counts_or_zero("occurrences").alias("row_count"),
            sum_counts_or_zero(when(isnull("value"), col("occurrences"))).alias(
                "null_count"
            ),
            count("value").alias("distinct_count"),
            sum_counts_or_zero(
                when(col("value") == unknown_value, col("occurrences"))
            ).alias("unknown_count"),
        )
    )
    return profile.withColumn(
        "is_constant", expr("distinct_count = 1 AND null_count = 0")
    )
