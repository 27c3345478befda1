"""Skew handling: a hot key with a third of the rows is split across tasks without broadcasting."""

import math

import pytest
from pyspark.sql import functions as F

from lastro.model.table import Table, required
from lastro.operators.deliveries import latest
from lastro.operators.history import join_version_as_of
from lastro.operators.joins import semi_join, lookup, lookup_in_place
from lastro.operators.ordered import exact_quantiles, with_running_totals
from lastro.plans.ledger import RawLedger
from lastro.reports.open_items import month_end_aging
from lastro.reports.partners import top_partners

N_ROWS = 300_000


@pytest.fixture
def rows(spark, settings):
    """Return skewed rows, with settings scaled down so Spark treats them as a large table."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
        }
    )
    return spark.range(N_ROWS, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 7, id) AS key"
    )


def largest_partition_share(df) -> float:
    sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).agg(F.count("id")).collect()
    ]
    assert sum(sizes) == N_ROWS
    return max(sizes) / N_ROWS


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_lookup_on_aggregated_table_splits_hot_key(rows, key_type):
    rows = rows.selectExpr("nullif(id, -1) AS id", f"CAST(key AS {key_type})")
    lookup_df = rows.groupBy("key").agg(F.max("id").alias("highest"))
    assert (
        largest_partition_share(rows.join(lookup_df, "key").where("id <= highest"))
        > 1 / 3
    )
    assert largest_partition_share(lookup(rows, lookup_df, "key", "inner")) < 0.1
    assert largest_partition_share(semi_join(rows, lookup_df.select("key"))) < 0.1


def test_lookup_splits_hot_key_with_default_aqe_skew_rules(rows, settings):
    aqe_prefix = "spark.sql.adaptive"
    settings({f"{aqe_prefix}.forceOptimizeSkewedJoin": "false"})
    settings({f"{aqe_prefix}.skewJoin.skewedPartitionFactor": "5"})
    rows = rows.selectExpr("nullif(id, -1) AS id", "key")
    lookup_df = rows.groupBy("key").agg(F.max("id").alias("highest"))
    assert largest_partition_share(lookup(rows, lookup_df, "key", "inner")) < 0.1


@pytest.mark.parametrize("hot", ["'7'", "NULL"])
def test_lookup_on_bucketed_table_splits_hot_key(rows, warehouse, hot):
    fields = (required("key"), required("found", "bigint"))
    table = Table("marts", "bucketed", "", fields, order=("key",), joined_by="key")
    warehouse.write(table, rows.selectExpr("id AS key", "id AS found"))
    rows = rows.selectExpr(
        "nullif(id, -1) AS id", f"IF(key = 7, {hot}, string(key)) AS key"
    )
    bucketed_df = warehouse.read_located(table).select(table.columns)
    joined_df = lookup_in_place(rows, bucketed_df, "key", rows, crowd=1000)
    assert largest_partition_share(joined_df.where("key <=> string(found)")) < 0.2


def test_as_of_join_splits_hot_key(rows):
    entries_df = rows.withColumn("day", F.expr("date_from_unix_date(int(id % 100))"))
    version = F.expr("explode(sequence(0, IF(key = 7, 90, 0), 10))")
    history_df = (
        rows.select("key")
        .distinct()
        .withColumn("version", version)
        .selectExpr(
            "*",
            "date_from_unix_date(version) AS vigencia_inicio",
            "IF(key = 7 AND version < 90, date_from_unix_date(version + 10), NULL) AS vigencia_fim",
            "version = 0 AS is_first",
        )
    )
    joined_df = join_version_as_of(entries_df, history_df, "key", "day", "version")
    assert (
        largest_partition_share(
            joined_df.where("version <=> IF(key = 7, id % 100 - id % 10, 0)")
        )
        < 0.1
    )


def test_quantiles_are_exact_for_skewed_group(rows):
    result_df = (
        exact_quantiles(rows.where("key <= 7"), ["key"], "id", 4)
        .where("key = 7")
        .orderBy("k")
    )
    ids = sorted([7, *range(0, N_ROWS, 3)])
    quartiles = [ids[math.ceil(k * len(ids) / 4) - 1] for k in (1, 2, 3)]
    assert [row.id for row in result_df.collect()] == quartiles


def test_running_totals_split_skewed_group_across_partitions(rows):
    totals_df = with_running_totals(rows, ["key"], ["id"], {"number": F.lit(1)})
    assert largest_partition_share(totals_df.selectExpr("number AS id")) < 0.2


def capture_final_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_latest_uses_partial_aggregation_before_shuffle(rows, capsys):
    assert "partial_max" in capture_final_plan(
        latest(rows, ["key"], order=["id"]), capsys
    )


def test_top_partners_applies_group_limit_before_shuffle(spark, messy_folder, capsys):
    plan = capture_final_plan(
        top_partners(RawLedger.from_folder(spark, messy_folder)), capsys
    )
    assert "row_number(), 10, Partial" in plan


def test_report_scans_ledger_once_and_prunes_description_column(
    spark, sample_folder, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    report_df = month_end_aging(RawLedger.from_folder(spark, sample_folder))
    report_df.collect()
    plan = capture_final_plan(report_df, capsys).splitlines()
    [scan] = [line for line in plan if "financeiras.parquet" in line]
    assert "descricao" not in scan
