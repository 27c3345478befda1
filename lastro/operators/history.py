"""Build, query and validate slowly changing dimension (SCD) Type 2 history.

A version is valid from ``vigencia_inicio`` (inclusive) to ``vigencia_fim`` (exclusive). A member
has at most one version per day, so every window partition is bounded by the number of days,
regardless of how many records arrive for that member.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.lineage import load_day
from lastro.model.raw import RECENCY_ORDER
from lastro.operators.joins import lookup
from lastro.operators.shaping import union_by_name

START, END = "vigencia_inicio", "vigencia_fim"


def build_history(
    member_key: str, *sources: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Build SCD2 versions, one per maximal run of days on which a member's state is unchanged.

    Each source is a pair of a DataFrame and the state columns it provides. On any day, the latest
    record from each source applies. A member's history starts with its first record in the first
    source, which also supplies ``source_system``.
    """
    source_cols = [f"_source{position}" for position in range(len(sources))]
    records_df = union_by_name(
        df.select(
            member_key,
            load_day().alias(START),
            F.expr(
                f"struct({', '.join([*RECENCY_ORDER, 'source_system', *columns])}) AS {source_col}"
            ),
        )
        for source_col, (df, columns) in zip(source_cols, sources)
    )
    daily_df = records_df.groupBy(member_key, START).agg(
        *(F.max(c).alias(c) for c in source_cols)
    )
    # The latest record per day is now selected, so keep its lineage fields out of the next shuffle.
    daily_df = daily_df.withColumns(
        {c: F.col(c).dropFields(*RECENCY_ORDER) for c in source_cols}
    )

    window = Window.partitionBy(member_key).orderBy(START)
    filled_df = daily_df.withColumns(
        {c: F.last(c, ignorenulls=True).over(window) for c in source_cols}
    )
    state_fields = ", ".join(
        f"{c}.{name}" for c, (_, names) in zip(source_cols, sources) for name in names
    )
    states_df = filled_df.where(F.isnotnull(source_cols[0])).selectExpr(
        member_key,
        START,
        f"struct({state_fields}) AS _state",
        f"{source_cols[0]}.source_system",
    )
    return (
        states_df.withColumn("_before", F.lag("_state").over(window))
        .where("NOT _state <=> _before")
        .withColumn(END, F.lead(START).over(window))
        .withColumns({"is_current": F.isnull(END), "is_first": F.isnull("_before")})
        .selectExpr(
            member_key,
            "_state.*",
            START,
            END,
            "is_current",
            "is_first",
            "source_system",
        )
    )


def is_valid_on(as_of_date: date | Column) -> Column:
    """Return a predicate that is true for versions in effect on the given date."""
    return (F.col(START) <= as_of_date) & (F.isnull(END) | (F.col(END) > as_of_date))


def snapshot_as_of(history_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return a point-in-time snapshot. Members first loaded after the date are excluded."""
    return history_df.where(is_valid_on(as_of_date))


def current(history_df: DataFrame) -> DataFrame:
    return history_df.where("is_current")


def join_version_as_of(
    df: DataFrame,
    history_df: DataFrame,
    member_key: str,
    date_col: str,
    *columns: Column | str,
) -> DataFrame:
    """Add columns from the version in effect on each row's date; null for unknown members.

    History starts when a member is first loaded, which may be after its first transaction. Earlier
    dates and null dates therefore match the first version. No rows are dropped or duplicated.
    """
    bounds = F.expr(f"IF(is_first, NULL, {START}) AS _from"), F.expr(f"{END} AS _until")
    versions_df = history_df.select(member_key, *bounds, *columns)
    in_range = (
        f"(_from IS NULL OR {date_col} >= _from) AND ({date_col} < _until) IS NOT FALSE"
    )
    return lookup(df, versions_df, member_key, where=in_range).drop("_from", "_until")


def join_current_version(
    df: DataFrame, history_df: DataFrame, member_key: str, *columns: Column | str
) -> DataFrame:
    """Add columns from each member's current version; null for unknown members."""
    return lookup(df, current(history_df).select(member_key, *columns), member_key)


def describe_changes(
    history_df: DataFrame, member_key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Add ``version_number`` and ``changed``, the tracked columns changed since the prior version."""
    window = Window.partitionBy(member_key).orderBy(START)
    version_number = F.row_number().over(window)
    changed_names = (
        F.when(~F.equal_null(name, F.lag(name).over(window)), name)
        for name in sorted(tracked_cols)
    )
    changed = F.when(version_number > 1, F.concat_ws(",", *changed_names))
    return history_df.withColumns(
        {"version_number": version_number, "changed": changed}
    )


def find_history_violations(
    history_df: DataFrame, member_key: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return members with inverted periods, gaps, overlaps, or not exactly one current version."""
    window = Window.partitionBy(member_key).orderBy(START, *tie_breakers)
    start = F.col(START)
    end = F.col(END)
    next_start = F.col("_next_start")
    overlaps = next_start.isNotNull() & (end.isNull() | (end > next_start))
    return (
        history_df.withColumn("_next_start", F.lead(START).over(window))
        .groupBy(member_key)
        .agg(
            F.count("*").alias("n_periods"),
            F.count_if("is_current").alias("n_current"),
            F.count_if(end <= start).alias("n_inverted"),
            F.count_if(end < next_start).alias("n_gaps"),
            F.count_if(overlaps).alias("n_overlaps"),
        )
        .where("n_current != 1 OR n_inverted + n_gaps + n_overlaps > 0")
    )
