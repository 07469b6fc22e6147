"""Global aggregates collected to the driver for use in later steps of a job."""

from pyspark.sql import Column, DataFrame, Row


def compute_totals(df: DataFrame, /, **aggregates: Column) -> Row:
    """Eagerly compute the named aggregates over all of ``df`` and return them as a single row."""
    [row] = df.agg(*(value.alias(name) for name, value in aggregates.items())).collect()
    return row
