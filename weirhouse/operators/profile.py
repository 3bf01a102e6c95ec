"""Compute column-level and table-level profiling metrics in a single scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, get, inline, lit, posexplode, struct

from weirhouse.sources.tables import Tables, create_local_dataframe, union_by_name


def profile_columns(
    df: DataFrame, columns: Sequence[str], **metrics: Callable[[str], Column]
) -> DataFrame:
    """Return ``column_name`` and ``metrics``, one row per column. Each metric maps a column name to an aggregate."""
    entries = [
        struct(
            lit(column).alias("column_name"),
            *[metric(column).alias(name) for name, metric in metrics.items()]
        )
        for column in columns
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``occurrences`` for each distinct value, including null.

    The columns must share a type. Counts are partially aggregated before the shuffle, so even a heavily
    skewed value shuffles only one row per task.
    """
    unpivoted = df.select(posexplode(array(*columns)).alias("position", "value"))
    counts = unpivoted.groupBy("position", "value").agg(count("*").alias("occurrences"))
    return counts.select(
        get(lit(list(columns)), "position").alias("column_name"), "value", "occurrences"
    )


def profile_tables(tables: Tables, **metrics: Column) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``metrics`` for each table, including empty ones.

    All tables share one aggregation, in which missing columns are null.
    """
    labelled = [
        with_labels(df, table_name=name, is_row=True) for name, df in tables.items()
    ]
    table_names = create_local_dataframe(
        labelled[0].sparkSession, [(name,) for name in tables], "table_name string"
    )
    aggregates = [
        metric.alias(name)
        for name, metric in {"row_count": count("is_row"), **metrics}.items()
    ]
    return (
        union_by_name([table_names, *labelled]).groupBy("table_name").agg(*aggregates)
    )


def with_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the source of each row after a union."""
    return df.select(*[lit(value).alias(name) for name, value in labels.items()], "*")
