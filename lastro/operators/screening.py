"""Raw record validation: typed values for valid records, rejection reasons for invalid ones."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.folders import Scratch
from lastro.functions.text import WHITESPACE
from lastro.functions.values import value_of
from lastro.model.raw import SUPPLEMENTARY_LINEAGE_FIELDS, Feed, SemanticType
from lastro.operators.deliveries import latest
from lastro.operators.shaping import with_pushdown_barrier

_DELIVERY = "_delivery"

# Error code reported when a value is present but cannot be parsed.
_PROBLEM_BY_SEMANTIC_TYPE = {
    SemanticType.DATE: "unreadable",
    SemanticType.AMOUNT: "unreadable",
    SemanticType.DIGITS: "unreadable",
    SemanticType.CODE_WORD: "domain",
}


@dataclass(frozen=True)
class ValidationRule:
    """A SQL predicate on a parsed raw column, and the error code reported unless it is true."""

    column: str
    holds: str
    problem: str


@dataclass(frozen=True)
class Screening:
    """Raw records with their typed values, and the rules they must pass in addition to parsing."""

    feed: Feed
    rows: DataFrame
    rules: tuple[ValidationRule, ...] = ()

    def require(
        self, *rules: ValidationRule, rows: DataFrame | None = None
    ) -> "Screening":
        """Return a copy with added rules. Pass enriched ``rows`` if the rules need extra columns."""
        return replace(
            self, rules=self.rules + rules, rows=self.rows if rows is None else rows
        )

    @property
    def _passes(self) -> str:
        not_null_checks = [
            f"{f.read_name} IS NOT NULL" for f in self.feed.payload if f.needed
        ]
        return " AND ".join(
            not_null_checks + [f"({rule.holds})" for rule in self.rules]
        )

    def accepted(self) -> DataFrame:
        """Return the typed values and lineage of valid records, including duplicates."""
        return self.rows.where(self._passes).drop(_DELIVERY)

    def rejected(self) -> DataFrame:
        """Return deduplicated invalid records in raw form, with ``reasons`` and ``n_copies``."""
        invalid_df = self.rows.where(f"({self._passes}) IS NOT TRUE")
        return latest(
            invalid_df.selectExpr(f"{_DELIVERY}.*", f"{self._reasons()} AS reasons"),
            ["ingestion_id"],
            F.sum("n_copies").alias("n_copies"),
            columns=[*self.feed.columns, "reasons"],
        )

    def sort_out(
        self, scratch: Scratch, bucketed: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the latest valid record per natural id and the ``rejected`` records in one pass.

        If ``bucketed``, the valid records are bucketed by id, so a join on it does not reshuffle them.
        """
        key = self.feed.natural_id
        value_cols = [
            name for name in self.rows.columns if name not in (key, _DELIVERY)
        ]
        # Natural ids are trimmed, so a leading space keeps rejected keys from colliding with them.
        validated_df = self._with_reasons().selectExpr(
            f"* EXCEPT ({key}, {_DELIVERY})",
            f"IF(reasons IS NULL, {key}, concat(' ', ingestion_id)) AS {key}",
            f"IF(reasons IS NULL, NULL, {_DELIVERY}) AS {_DELIVERY}",
        )
        n_copies = F.sum(f"{_DELIVERY}.n_copies").alias("n_copies")
        latest_df = latest(validated_df, [key], n_copies).withColumn(
            "accepted", F.isnull("reasons")
        )
        materialized_df = (
            scratch.keep_in_buckets(latest_df, key)
            if bucketed
            else scratch.keep(latest_df, "accepted")
        )
        raw_cols = (f"{_DELIVERY}.{name}" for name in self.feed.columns)
        return (
            materialized_df.where("accepted").selectExpr(key, *value_cols),
            materialized_df.where("NOT accepted").selectExpr(
                *raw_cols, "reasons", "n_copies"
            ),
        )

    def judged(self) -> DataFrame:
        """Return the typed values of all records, with ``reasons`` null for the valid ones."""
        return self._with_reasons().drop(_DELIVERY)

    def _with_reasons(self) -> DataFrame:
        reasons = f"IF({self._passes}, NULL, {self._reasons()}) AS reasons"
        return self.rows.selectExpr("*", reasons)

    def _reasons(self) -> str:
        """Build SQL listing each column's first failure as ``column:problem``, sorted by column."""
        cases = defaultdict(str)
        for rule in (*_parsing_rules(self.feed), *self.rules):
            reason = f"{rule.column}:{rule.problem}"
            cases[
                f"{rule.column}:"
            ] += f"WHEN ({rule.holds}) IS NOT TRUE THEN '{reason}' "
        return (
            f"concat_ws(',', {', '.join(f'CASE {cases[c]}END' for c in sorted(cases))})"
        )


def _parsing_rules(feed: Feed) -> Iterator[ValidationRule]:
    """Yield the rules that explain why a required value is null after parsing."""
    for field in feed.payload:
        is_parsed = f"{field.read_name} IS NOT NULL"
        if field.needed and field.meaning in _PROBLEM_BY_SEMANTIC_TYPE:
            is_not_blank = f"btrim({_DELIVERY}.{field.name}, '{WHITESPACE}') != ''"
            yield ValidationRule(field.name, is_not_blank, "missing")
            yield ValidationRule(
                field.name, is_parsed, _PROBLEM_BY_SEMANTIC_TYPE[field.meaning]
            )
        elif field.needed:
            yield ValidationRule(field.name, is_parsed, "missing")


def screen(deliveries: DataFrame, feed: Feed) -> Screening:
    """Parse a feed's payload by semantic type and set up validation of its required columns.

    Rows reprocessed from quarantine may already have an ``n_copies`` column.
    """
    n_copies_sql = (
        "coalesce(n_copies, 1L)" if "n_copies" in deliveries.columns else "1L"
    )
    typed_df = deliveries.select(
        *(value_of(field).alias(field.read_name) for field in feed.payload),
        *(field.name for field in SUPPLEMENTARY_LINEAGE_FIELDS),
        F.expr(
            f"struct({', '.join(feed.columns)}, {n_copies_sql} AS n_copies) AS {_DELIVERY}"
        ),
    )
    required_cols = [field.read_name for field in feed.payload if field.needed]
    return Screening(feed, with_pushdown_barrier(typed_df, required_cols))
