"""Materialized views of counts and sums, maintained incrementally from signed source changes.

An updated row contributes its old values with a negative sign and its new values with a positive
sign. An incremental refresh aggregates these deltas per group and adds them to the affected stored
groups, so it never rescans the source.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.folders import Scratch
from lastro.model import domains, refined
from lastro.model.run import Run
from lastro.model.table import MONEY_TOTAL, Field, Table, required
from lastro.operators.changes import SIGN
from lastro.plans.merging import UpstreamChanges, create, merge, stored_rows
from lastro.sources.catalog import MARTS
from lastro.sources.warehouse import Warehouse

# The grouping values serialized as one string, which gives a null-safe join key.
_GROUP_KEY = "grupo"


@dataclass(frozen=True)
class DerivedColumn:
    """A view column, defined by a name, a type and a SQL expression over the source columns."""

    name: str
    type: str
    sql: str


@dataclass(frozen=True)
class AggregateView:
    """``SELECT groups, sums FROM source WHERE where GROUP BY groups``, with nulls summed as zero.

    ``size`` is a group's row count, and the group is deleted when it reaches zero. Sums must use
    exact numeric types, or retracting a value would not cancel out adding it.
    """

    name: str
    comment: str
    source: Table
    groups: tuple[DerivedColumn, ...]
    sums: tuple[DerivedColumn, ...]
    where: str = "true"
    size: DerivedColumn = DerivedColumn("n_rows", "bigint", "1")

    def __post_init__(self):
        if inexact_columns := [
            c.name for c in self.sums if not c.type.startswith(("bigint", "decimal"))
        ]:
            raise ValueError(
                f"{', '.join(inexact_columns)} must be summed as bigint or decimal"
            )

    @cached_property
    def table(self) -> Table:
        columns = (Field(c.name, c.type) for c in (*self.groups, self.size, *self.sums))
        key_options = dict.fromkeys(("grain", "order", "searched_by"), (_GROUP_KEY,))
        return Table(
            MARTS,
            self.name,
            self.comment,
            (*columns, required(_GROUP_KEY)),
            **key_options,
        )

    def query(self, source_name: str) -> str:
        """Return the SQL that computes the full view from the named table or view."""
        group_exprs = (f"CAST({c.sql} AS {c.type}) AS {c.name}" for c in self.groups)
        sum_exprs = (_sum_sql(c.sql, c) for c in (self.size, *self.sums))
        return (
            f"SELECT {', '.join([*group_exprs, *sum_exprs])} FROM {source_name} WHERE {self.where}"
            f" GROUP BY ALL HAVING sum({self.size.sql}) != 0"
        )


NET_RESULT = f"IF(tipo_transacao = '{domains.REVENUE}', valor_liquido, -valor_liquido)"
MONTHLY_RESULT = AggregateView(
    "resultado_mensal_armazenado",
    "Revenue less expense per month, area and currency, without cancelled entries",
    refined.FACT_TRANSACTIONS,
    (
        DerivedColumn("month_start", "date", "trunc(data, 'month')"),
        DerivedColumn("id_area_natural", "string", "id_area_natural"),
        DerivedColumn("codigo_iso", "string", "codigo_iso"),
    ),
    (DerivedColumn("resultado", MONEY_TOTAL, NET_RESULT),),
    where=f"status_pagamento != '{domains.CANCELLED}'",
)


def refresh_view(warehouse: Warehouse, view: AggregateView, run: Run) -> DataFrame:
    """Refresh a materialized view and return it. A new definition triggers a full refresh.

    The source version is published together with the sums, so no change is applied twice.
    """
    table = view.table
    upstream = UpstreamChanges(
        warehouse, table, [view.source], query=view.query(view.source.full_name)
    )
    if upstream.from_scratch:
        totals_df = _compute_deltas(
            view, warehouse.read(view.source).withColumn(SIGN, F.lit(1))
        )
        draft = create(warehouse, table, totals_df.where(f"{view.size.name} != 0"), run)
        warehouse.publish(draft.amend(notes=upstream.notes))
    elif not upstream.unchanged:
        with Scratch(warehouse.spark) as scratch:
            deltas_df = scratch.keep(
                _compute_deltas(view, upstream.signed_changes(view.source))
            )
            stored_df = stored_rows(warehouse, table, deltas_df.select(_GROUP_KEY))
            totals_df = _aggregate_by_group(
                view, deltas_df.union(stored_df.select(deltas_df.columns))
            )
            draft = merge(
                warehouse,
                table,
                totals_df.where(f"{view.size.name} != 0"),
                run,
                stored_df,
            )
        warehouse.publish(draft.amend(notes=upstream.notes))
    return warehouse.read(table).drop(_GROUP_KEY)


def _compute_deltas(view: AggregateView, signed_df: DataFrame) -> DataFrame:
    """Aggregate signed source rows into one delta per group."""
    row_deltas_df = signed_df.where(view.where).selectExpr(
        *(f"CAST({c.sql} AS {c.type}) AS {c.name}" for c in view.groups),
        *(f"{SIGN} * ({c.sql}) AS {c.name}" for c in (view.size, *view.sums)),
    )
    return _aggregate_by_group(view, row_deltas_df)


def _aggregate_by_group(view: AggregateView, df: DataFrame) -> DataFrame:
    group_columns = [column.name for column in view.groups]
    sum_exprs = (
        F.expr(_sum_sql(column.name, column)) for column in (view.size, *view.sums)
    )
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    aggregated_df = df.groupBy(*group_columns).agg(*sum_exprs)
    return aggregated_df.withColumn(
        _GROUP_KEY, F.to_json(F.struct(*group_columns), json_options)
    )


def _sum_sql(sql: str, column: DerivedColumn) -> str:
    return f"CAST(coalesce(sum(CAST({sql} AS {column.type})), 0) AS {column.type}) AS {column.name}"
