"""Prevent Catalyst from evaluating an expensive expression more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pinned_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but blocks predicate pushdown so later filters read the column instead of repeating `expr`."""
    return df.withColumn(col_name, F.explode(F.array(expr)))


def pin_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Force the columns to be evaluated at this point in the plan.

    Spark can fail to plan a Python UDF when nested lambdas are inlined into its arguments.
    """
    other_cols = [name for name in df.columns if name not in col_names]
    return df.select(*other_cols, F.inline(F.array(F.struct(*col_names)))).select(
        *df.columns
    )


def explode_non_null(
    df: DataFrame, array_col: str, output_col: str, *keep_cols: str
) -> DataFrame:
    """Return one row per non-null element of `array_col`.

    With a plain `explode`, Catalyst infers a non-empty filter that evaluates the array two more times.
    """
    return df.select(*keep_cols, F.explode_outer(array_col).alias(output_col)).where(
        F.col(output_col).isNotNull()
    )
