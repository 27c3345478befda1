"""Change detection between incoming rows and a stored table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.model.run import Run
from lastro.model.table import ETL_METADATA_FIELDS, Field, Table
from lastro.operators.shaping import apply_defaults

ACTION, FORMER = "action", "former"
# +1 for a row added to the table, -1 for a row removed from it.
SIGN = "sign"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
# Only unaudited columns differ: the row is rewritten but does not count as an update.
REWRITTEN = "rewritten"


def find_changes(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    table: Table,
    run: Run,
    origin_column: str,
) -> DataFrame:
    """Return change records between ``incoming_df`` and the ``stored_df`` rows it replaces.

    Each record has the table columns to write (the old values for deletes), its ``action``, and
    the stored row's before image (``former``) and ``origin_column``.
    Columns missing from ``incoming_df``, including the surrogate key and ``criado_em``, keep their
    stored value, or take their default on insert. Only inserted and updated rows get the run's
    batch ID and timestamp.
    """
    value_columns = [name for name in table.columns if name not in table.grain]
    provided_columns = set(incoming_df.columns) - {
        field.name for field in ETL_METADATA_FIELDS
    }
    unaudited_columns = [
        name
        for name in value_columns
        if name in provided_columns and name in table.unaudited
    ]
    audited_columns = [
        name
        for name in value_columns
        if name in provided_columns and name not in table.unaudited
    ]

    def pack_values(df: DataFrame, struct_name: str, *extra_columns: str) -> DataFrame:
        key_exprs, value_exprs = (
            [table[c].cast for c in columns] for columns in (table.grain, value_columns)
        )
        return df.selectExpr(
            *key_exprs,
            f"struct({', '.join(value_exprs)}) AS {struct_name}",
            *extra_columns,
        )

    def has_changed(columns: list[str]) -> Column:
        all_equal = " AND ".join(f"_old.{name} <=> _new.{name}" for name in columns)
        return F.expr(f"NOT ({all_equal or 'true'})")

    def build_merge_expr(name: str) -> str:
        if name in provided_columns:
            use_new_value = f"{ACTION} != '{DELETED}'"
        elif name in ("etl_batch_id", "atualizado_em"):
            use_new_value = f"{ACTION} IN ('{INSERTED}', '{UPDATED}')"
        else:
            use_new_value = f"{ACTION} = '{INSERTED}'"
        return f"IF({use_new_value}, _new.{name}, _old.{name}) AS {name}"

    action = (
        F.when(F.isnull("_old"), INSERTED)
        .when(F.isnull("_new"), DELETED)
        .when(has_changed(audited_columns), UPDATED)
        .when(has_changed(unaudited_columns), REWRITTEN)
    )
    before_columns = (
        f"_old.{f.name}" if f.name in value_columns else f.name
        for f in before_image_fields(table)
    )
    with_defaults_df = apply_defaults(incoming_df, table, run)
    return (
        pack_values(stored_df, "_old", origin_column)
        .join(pack_values(with_defaults_df, "_new"), list(table.grain), "full")
        .withColumn(ACTION, action)
        .where(F.isnotnull(ACTION))
        .withColumn(FORMER, F.when(F.isnotnull("_old"), F.struct(*before_columns)))
        .selectExpr(
            *table.grain,
            *map(build_merge_expr, value_columns),
            ACTION,
            FORMER,
            origin_column,
        )
    )


def before_image_fields(table: Table) -> list[Field]:
    return [field for field in table.fields if not field.bulky]


def to_signed_rows(changes_df: DataFrame, table: Table) -> DataFrame:
    """Expand ``find_changes`` output into before and after images, with ``sign`` -1 and +1."""
    after_image = (
        f"struct({', '.join(field.name for field in before_image_fields(table))})"
    )
    stack_expr = f"stack(2, -1, {FORMER}, 1, IF({ACTION} = '{DELETED}', NULL, {after_image})) AS ({SIGN}, row)"
    return (
        changes_df.selectExpr(stack_expr).where("row IS NOT NULL").select("row.*", SIGN)
    )
