"""Helpers for reshaping DataFrames and conforming them to a declared table schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.model.run import Run
from lastro.model.table import RunDefault, Table


def empty_table_sql(table: Table) -> str:
    null_columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return f"SELECT {null_columns} WHERE false"


def empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.sql(empty_table_sql(table))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def named_struct(values: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in values.items()))


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per variant without rescanning the input."""
    return F.inline(F.array(*map(named_struct, variants)))


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown through expensive columns, which would evaluate them twice.

    Spark cannot push a filter below the generator that produces its input, even a single-row one.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")


def apply_defaults(df: DataFrame, table: Table, run: Run) -> DataFrame:
    """Add the table's missing columns with their default values. Existing nulls are preserved."""
    existing_cols = set(df.columns)
    defaults = {}
    for field in table.fields:
        if field.name not in existing_cols:
            is_run_default = isinstance(field.default, RunDefault)
            value = (
                getattr(run, field.default.value) if is_run_default else field.default
            )
            defaults[field.name] = F.lit(value).cast(field.type)
    return df.withColumns(defaults)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order. An invalid cast fails the job."""
    return df.selectExpr(*(field.cast for field in table.fields))
