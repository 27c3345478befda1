"""Relational constraints implemented as data quality checks, since Parquet enforces none."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.model.table import Table
from lastro.operators.joins import lookup, flag_matches
from lastro.operators.shaping import union_by_name

ParentRows = Callable[[Table], DataFrame]

_UNLIMITED = 2**63 - 1
_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


class ConstraintError(ValueError):
    """Raised when rows violate a table's constraints. ``counts`` holds the row count per rule."""

    def __init__(self, table: Table, counts: dict[str, int]):
        self.counts = counts
        summary = ", ".join(
            f"{rule} ({n_rows} rows)" for rule, n_rows in sorted(counts.items())
        )
        super().__init__(f"{table.full_name} would break: {summary}")


def row_rules(table: Table) -> dict[str, str]:
    """Map each row-level rule to the SQL predicate that is true when the rule is violated."""
    rules = {}
    for field in table.fields:
        name = field.name
        if field.required:
            rules[f"{name}:not_null"] = f"{name} IS NULL"
        if field.allowed:
            rules[f"{name}:domain"] = (
                f"{name} NOT IN ({', '.join(map(repr, field.allowed))})"
            )
        if field.between:
            rules[f"{name}:range"] = "{} NOT BETWEEN {} AND {}".format(
                name, *field.between
            )
        if field.width:
            # Only trailing spaces may exceed the length of a fixed-width column.
            rules[f"{name}:too_long"] = f"length(rtrim({name})) > {field.width}"
        if field.uuid:
            rules[f"{name}:bad_uuid"] = f"{name} NOT RLIKE r'{_UUID_PATTERN}'"
    return rules


def key_rules(table: Table) -> dict[str, tuple[str, ...]]:
    """Map each primary key or unique rule to its key columns."""
    rules = {
        f"{'+'.join(key)}:unique": key for key in (table.grain, *table.unique) if key
    }
    if table.key:
        rules[f"{table.key}:primary_key"] = (table.key,)
    return rules


def rule_names(table: Table) -> list[str]:
    foreign_keys = (f"{field.name}:foreign_key" for field in table.foreign_keys)
    return [*row_rules(table), *key_rules(table), *foreign_keys]


def with_violations(df: DataFrame, table: Table, read_parent: ParentRows) -> DataFrame:
    """Add ``violations``, the sorted names of all rules that each row violates.

    Every row with a duplicate key is flagged. A null in a unique or foreign key is not a violation.
    """
    columns, predicates = df.columns, row_rules(table)
    checked_df = df
    for rule, key in key_rules(table).items():
        flag = f"_check{len(predicates)}"
        duplicates_df = (
            df.groupBy(*key).agg(F.count("*").alias(flag)).where(f"{flag} > 1")
        )
        checked_df = lookup(checked_df, duplicates_df, key)
        predicates[rule] = f"{flag} IS NOT NULL"
    for field in table.foreign_keys:
        flag = f"_check{len(predicates)}"
        parent_keys_df = read_parent(field.parent).select(field.parent.key)
        checked_df = flag_matches(checked_df, field.name, parent_keys_df, flag)
        predicates[f"{field.name}:foreign_key"] = (
            f"{field.name} IS NOT NULL AND NOT {flag}"
        )
    names = ", ".join(
        f"IF({predicates[rule]}, '{rule}', NULL)" for rule in sorted(predicates)
    )
    return checked_df.selectExpr(
        *columns, f"array_compact(array({names})) AS violations"
    )


def count_violations(df: DataFrame, table: Table, read_parent: ParentRows) -> DataFrame:
    """Return ``n_violations`` per applicable rule, and the ``highest`` value of a surrogate key.

    All rules share one scan and one aggregation. A row is counted under every rule it violates.
    """
    quoted_names = ", ".join(map(repr, rule_names(table)))
    names_sql = (
        f"IF(rule < 0, split(text, ','), array(get(array({quoted_names}), rule)))"
    )
    return (
        _explode_key_usages(df, table, read_parent)
        .groupBy("rule", "number", "text")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("max(allowed) AS allowed"))
        .withColumn("rule", F.explode(F.expr(names_sql)))
        .groupBy("rule")
        .agg(
            F.expr("sum(IF(n_rows > allowed, n_rows, 0)) AS n_violations"),
            F.expr("max(number) AS highest"),
        )
    )


def _explode_key_usages(
    df: DataFrame, table: Table, read_parent: ParentRows
) -> DataFrame:
    """Emit one record per key value a row uses, as ``number`` or ``text``, with its ``rule`` index.

    ``allowed`` is the maximum number of rows that may use the value: 0 for a violated row-level
    rule, 1 for a unique key, and 0 for a foreign key unless the parent table contains it. Each
    parent key lifts that limit through a record whose ``n_rows`` is 0.
    """
    names = rule_names(table)

    def usage_sql(
        rule: str, condition: str, limit: int, number: str = "NULL", text: str = "NULL"
    ) -> str:
        fields_sql = (
            f"bigint({number}) AS number, string({text}) AS text, {limit}L AS allowed"
        )
        return (
            f"struct(IF({condition}, {names.index(rule)}, NULL) AS rule, {fields_sql})"
        )

    usages, parent_dfs = [], []
    for rule, key in key_rules(table).items():
        not_null = " AND ".join(f"{name} IS NOT NULL" for name in key)
        if key == (table.key,):
            usages.append(usage_sql(rule, not_null, 1, number=table.key))
        else:
            key_parts = ", ".join(f"string({name})" for name in key)
            usages.append(
                usage_sql(rule, not_null, 1, text=f"concat_ws(char(31), {key_parts})")
            )
    for field in table.foreign_keys:
        rule = f"{field.name}:foreign_key"
        usages.append(
            usage_sql(rule, f"{field.name} IS NOT NULL", 0, number=field.name)
        )
        parent_usage = usage_sql(rule, "true", _UNLIMITED, number=field.parent.key)
        parent_dfs.append(
            read_parent(field.parent).selectExpr(
                f"{parent_usage} AS claim", "0 AS n_rows"
            )
        )

    # A row's row-level violations are packed into one record and split again after aggregation.
    checks = (
        f"IF({predicate}, '{rule}', NULL)"
        for rule, predicate in row_rules(table).items()
    )
    violated = f"concat_ws(',', {', '.join([*checks, 'NULL'])})"
    usages.append(
        f"struct(-1 AS rule, bigint(NULL) AS number, {violated} AS text, 0L AS allowed)"
    )

    usages_df = df.selectExpr(
        f"explode(array({', '.join(usages)})) AS claim", "1 AS n_rows"
    )
    is_applicable = "claim.rule >= 0 OR claim.rule < 0 AND claim.text != ''"
    return union_by_name([usages_df.where(is_applicable), *parent_dfs]).select(
        "claim.*", "n_rows"
    )


def enforce_constraints(df: DataFrame, table: Table, read_parent: ParentRows) -> int:
    """Raise ``ConstraintError`` if any rule is violated; otherwise return the maximum key.

    Surrogate keys are dense, so each block of 64 is shuffled as a single 64-bit bitmap. This check
    is exact, and the violating rows are counted only if it fails.
    """
    bit_mask = "shiftleft(1L, int(coalesce(number, 0) & 63))"
    bitmaps_df = (
        _explode_key_usages(df, table, read_parent)
        .groupBy("rule", F.shiftright("number", 6).alias("word"), "text")
        .agg(
            F.expr("count_if(allowed = 1) AS n_unique"),
            F.expr(f"bit_or(IF(n_rows > 0, {bit_mask}, 0L)) AS claimed"),
            F.expr(f"bit_or(IF(n_rows = 0, {bit_mask}, 0L)) AS permitted"),
        )
    )
    is_violated = (
        "IF(n_unique > 0, n_unique > bit_count(claimed), (claimed & ~permitted) != 0)"
    )
    block_max_key = "IF(n_unique > 0, word * 64 + (length(bin(claimed)) - 1), NULL)"
    [(has_violations, max_key)] = bitmaps_df.selectExpr(
        f"any({is_violated})", f"max({block_max_key})"
    ).collect()
    if has_violations:
        violations = (
            count_violations(df, table, read_parent).where("n_violations > 0").collect()
        )
        raise ConstraintError(table, {row.rule: row.n_violations for row in violations})
    return max_key or 0
