"""All-or-nothing batch loading: as with database constraints, one invalid row rejects its batch."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.functions.lineage import load_day
from lastro.model import raw
from lastro.model.run import Run
from lastro.model.table import MONEY, ETL_METADATA_FIELDS, Field, Table, required
from lastro.operators.joins import semi_join, lookup
from lastro.operators.screening import Screening
from lastro.operators.shaping import apply_defaults
from lastro.plans.merging import append_new, merge
from lastro.session import run_concurrently
from lastro.sources.warehouse import Warehouse

BATCH_KEY = ("source_system", "load_day")

_SQL_TYPES = {raw.DATE: "date", raw.AMOUNT: MONEY}

STAGED_ENTRIES = Table(
    "staging",
    "transacoes_financeiras",
    "Typed deliveries of the batches that had no bad row",
    (
        *(
            Field(f.read_name, _SQL_TYPES.get(f.meaning, "string"))
            for f in raw.TRANSACTIONS.payload
        ),
        *raw.SUPPLEMENTARY_LINEAGE_FIELDS,
        required("load_day", "date"),
        *ETL_METADATA_FIELDS,
    ),
    grain=("ingestion_id",),
    period_of="load_day",
    order=BATCH_KEY,
)

REJECTED_BATCHES = Table(
    "quarantine",
    "lotes_recusados",
    "The rules that each refused batch broke",
    (
        required("source_system"),
        required("load_day", "date"),
        required("rule"),
        required("n_deliveries", "bigint"),
        *ETL_METADATA_FIELDS,
    ),
    grain=(*BATCH_KEY, "rule"),
)


def load_strict_batches(
    warehouse: Warehouse, screening: Screening, run: Run
) -> DataFrame:
    """Stage each source's daily batch only if all its rows are valid. Return a per-batch report."""
    validated_df = materialize(
        screening.judged().withColumn("load_day", load_day()).distinct()
    )
    invalid_df = validated_df.where("reasons IS NOT NULL")
    committed_df = lookup(
        validated_df, invalid_df.select(*BATCH_KEY).distinct(), BATCH_KEY, "left_anti"
    )
    staged_df = apply_defaults(committed_df, STAGED_ENTRIES, run)
    violations_df = (
        invalid_df.withColumn("rule", F.explode(F.split("reasons", ",")))
        .groupBy(*REJECTED_BATCHES.grain)
        .agg(F.count("*").alias("n_deliveries"))
    )
    previous_violations_df = semi_join(
        warehouse.read_located(REJECTED_BATCHES), validated_df.select(*BATCH_KEY)
    )
    warehouse.publish(
        *run_concurrently(
            warehouse.spark,
            partial(
                merge,
                warehouse,
                REJECTED_BATCHES,
                violations_df,
                run,
                replacing=previous_violations_df,
            ),
            partial(append_new, warehouse, STAGED_ENTRIES, staged_df, "ingestion_id"),
        )
    )

    written_counts_df = (
        warehouse.read(STAGED_ENTRIES)
        .groupBy(*BATCH_KEY)
        .agg(F.count("*").alias("n_written"))
    )
    batch_stats_df = validated_df.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("n_deliveries"),
        F.count("reasons").alias("n_bad"),
        F.min(F.when(F.isnotnull("reasons"), F.col("ingestion_id"))).alias("first_bad"),
        (F.count("reasons") == 0).alias("committed"),
    )
    report_df = batch_stats_df.join(written_counts_df, list(BATCH_KEY), "left")
    return report_df.withColumn("n_written", F.coalesce("n_written", F.lit(0)))
