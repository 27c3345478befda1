from datetime import date, datetime
from pathlib import Path

import pytest

from lastro.folders import Scratch
from lastro.model.run import Run, utc_datetime
from lastro.model.table import ETL_METADATA_FIELDS, Field, Table, required
from lastro.plans.merging import append_new, read_changes_since, merge, stored_rows
from lastro.session import run_concurrently
from lastro.sources.catalog import SqlCatalog
from lastro.sources.layout import Layout
from lastro.sources.versions import VersionedFolder
from lastro.sources.warehouse import Warehouse
from tests.support.comparing import index_by_key, values
from tests.support.deliveries import make_df

_FIELDS = (
    required("id"),
    required("day", "date"),
    Field("amount", "int"),
    Field("note"),
)
PLAIN = Table("marts", "plain", "It's plain", _FIELDS, grain=("id",), period_of="day")
KEYED = Table(
    "marts",
    "keyed",
    "",
    (required("sk", "bigint"), *_FIELDS, *ETL_METADATA_FIELDS),
    key="sk",
    grain=("id",),
    period_of="day",
    unaudited=("note",),
)
JAN, FEB, MAR = (date(2024, month, 15) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    def build_df(*records: tuple):
        return make_df(spark, PLAIN.ddl, [(*row, None, None)[:4] for row in records])

    return build_df


def test_staged_write_is_invisible_and_reader_keeps_its_snapshot(warehouse, rows):
    snapshot_df = warehouse.write(PLAIN, rows(("a", JAN)))
    staged = warehouse.stage(PLAIN, rows(("b", JAN)))
    assert values(warehouse.read(PLAIN), "id") == ["a"]
    warehouse.publish(staged)
    assert (values(snapshot_df, "id"), values(warehouse.read(PLAIN), "id")) == (
        ["a"],
        ["b"],
    )
    assert len(warehouse.superseded_files(PLAIN)) == 1


def test_conflicting_concurrent_write_is_rejected(spark, warehouse, rows):
    other_writer = Warehouse(spark, warehouse.root.uri)
    stale_write = other_writer.stage(PLAIN, rows(("b", JAN)))
    warehouse.write(PLAIN, rows(("a", JAN)))
    with pytest.raises(FileExistsError):
        other_writer.publish(stale_write)
    assert values(other_writer.read(PLAIN), "id") == ["a"]


def test_date_range_read_prunes_partitions(warehouse, rows):
    outliers = [("x", date(224, 1, 1)), ("y", date(1, 1, 1)), ("z", date(9999, 12, 31))]
    warehouse.write(
        PLAIN, rows(("a", JAN), ("b", FEB), ("c", date(2024, 2, 16)), *outliers)
    )
    filtered_df = warehouse.read_between(PLAIN, "day", date(2024, 2, 1), FEB)
    assert values(filtered_df, "id") == ["b"]
    assert [Path(file).parent.name for file in filtered_df.inputFiles()] == [
        "period=202402"
    ]
    assert values(warehouse.read_between(PLAIN, "day", date(2, 1, 1), JAN), "id") == [
        "a",
        "x",
    ]
    assert len(warehouse.version(PLAIN).parts) == 4


@pytest.mark.parametrize("months", [1, 12])
def test_catalog_scan_includes_boundary_dates(spark, tmp_path, rows, months):
    days = [
        date(year, *day)
        for year in (1, 1999, 2000, 2049, 2050)
        for day in ((1, 1), (12, 31))
    ]
    warehouse = Warehouse(spark, str(tmp_path), Layout(months))
    warehouse.write(PLAIN, rows(*((str(day), day) for day in days)))
    catalog = SqlCatalog(warehouse, prefix=f"every_day_{months}_")
    catalog.register(PLAIN)
    assert values(catalog.scan(PLAIN), "day") == days


def test_reopened_warehouse_keeps_original_layout(spark, tmp_path, rows):
    Warehouse(spark, str(tmp_path), Layout(months=3))
    reopened = Warehouse(spark, str(tmp_path))
    reopened.write(PLAIN, rows(("a", JAN), ("b", MAR), ("c", date(2024, 4, 1))))
    assert sorted(period for _, period in reopened.version(PLAIN).parts) == [
        202401,
        202404,
    ]
    assert values(reopened.read_between(PLAIN, "day", MAR, MAR), "id") == ["b"]


def test_append_skips_existing_keys_and_keeps_duplicates_within_batch(warehouse, rows):
    for batch in ([("a", JAN)] * 2, [("a", JAN), ("b", JAN)], [("b", JAN)]):
        warehouse.publish(append_new(warehouse, PLAIN, rows(*batch), "id"))
    assert values(warehouse.read(PLAIN), "id") == ["a", "a", "b"]
    assert warehouse.version(PLAIN).number == 2


def test_merge_tracks_audited_changes_and_rewrites_only_affected_partitions(
    spark, warehouse, rows
):
    first_run = Run(time=utc_datetime(2025, 1, 1))
    second_run = Run(time=utc_datetime(2025, 2, 2))
    initial_rows = [
        ("moves", JAN, 1),
        ("same", JAN),
        ("noted", JAN),
        ("goes", JAN),
        ("apart", MAR),
    ]
    warehouse.publish(merge(warehouse, KEYED, rows(*initial_rows), first_run))
    before = index_by_key(warehouse.read(KEYED), "id")

    incoming_df = rows(
        ("moves", FEB, None), ("same", JAN), ("noted", JAN, None, "!"), ("new", FEB)
    )
    existing_df = stored_rows(warehouse, KEYED, rows(*initial_rows[:4]).select("id"))
    warehouse.publish(merge(warehouse, KEYED, incoming_df, second_run, existing_df))
    after = index_by_key(warehouse.read(KEYED), "id")

    audit_values = {
        "atualizado_em": datetime(2025, 2, 2),
        "etl_batch_id": second_run.batch_id,
    }
    inserted_row = after.pop("new")
    assert inserted_row["sk"] > max(row["sk"] for row in before.values())
    assert inserted_row["criado_em"] == datetime(2025, 2, 2)
    assert after == {
        "moves": {**before["moves"], "day": FEB, "amount": None, **audit_values},
        "same": before["same"],
        "noted": {**before["noted"], "note": "!"},
        "apart": before["apart"],
    }
    assert warehouse.changed_partitions(KEYED, since=1) == {202401, 202402}
    expected_changes = [("goes", "deleted"), ("moves", "updated"), ("new", "inserted")]
    assert (
        values(read_changes_since(warehouse, KEYED, 1), "id", "action")
        == expected_changes
    )
    assert read_changes_since(warehouse, KEYED, 2) is None


def test_merge_reuses_files_without_changed_rows(warehouse, rows):
    def upsert(*records: tuple) -> set[str]:
        existing_df = stored_rows(warehouse, PLAIN, rows(*records).select("id"))
        warehouse.publish(merge(warehouse, PLAIN, rows(*records), Run(), existing_df))
        return set(warehouse.read(PLAIN).inputFiles())

    catalog = SqlCatalog(warehouse, prefix="carried_")
    catalog.register(PLAIN)
    v1_files = upsert(("a", JAN, 1))
    v2_files = upsert(("b", JAN, 1), ("c", JAN, 1))
    assert v1_files < v2_files and upsert(("b", FEB, 2)) & v2_files == v1_files
    assert len(warehouse.superseded_files(PLAIN)) == 1
    assert values(catalog.scan(PLAIN), "id", "amount") == [("a", 1), ("b", 2), ("c", 1)]


def test_small_update_does_not_increase_file_count(
    spark, warehouse, settings, many_partitions
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    year_df = spark.range(12_000).selectExpr(
        "id", "make_date(2024, 1 + int(id / 1000), 1) AS day"
    )
    year_df = year_df.selectExpr("string(id) AS id", "day", "0 AS amount")
    warehouse.publish(merge(warehouse, PLAIN, year_df, Run()))
    updates_df = year_df.where("id LIKE '%00'").replace(0, 1, "amount")
    existing_df = stored_rows(warehouse, PLAIN, updates_df.select("id"))
    warehouse.publish(merge(warehouse, PLAIN, updates_df, Run(), existing_df))
    assert len(warehouse.read(PLAIN).inputFiles()) == 12
    assert warehouse.read(PLAIN).selectExpr("count(*)", "sum(amount)").first() == (
        12_000,
        119,
    )


def test_surrogate_key_of_deleted_row_is_not_reused(warehouse, rows):
    warehouse.publish(merge(warehouse, KEYED, rows(("a", JAN)), Run()))
    [first_key] = values(warehouse.read(KEYED), "sk")
    warehouse.publish(merge(warehouse, KEYED, rows(("a", JAN)).limit(0), Run()))
    assert warehouse.read(KEYED).isEmpty()
    warehouse.publish(merge(warehouse, KEYED, rows(("a", JAN)), Run()))
    assert values(warehouse.read(KEYED), "sk")[0] > first_key
    assert values(read_changes_since(warehouse, KEYED, 1), "action") == ["inserted"]


def test_sql_reads_published_versions_and_materialized_views_need_refresh(
    spark, warehouse, rows
):
    catalog = SqlCatalog(warehouse, prefix="storage_test_")
    catalog.register(PLAIN)
    assert catalog.scan(PLAIN).isEmpty()
    assert spark.catalog.getTable(catalog.name(PLAIN)).description == "It's plain"

    warehouse.write(PLAIN, rows(("a", JAN, 1), ("b", FEB, 2)))
    query = f"SELECT sum(amount) AS total FROM {catalog.name(PLAIN)}"
    views = catalog.live_view("live", query), catalog.stored_view("kept", query)

    def read_totals() -> list:
        return [spark.table(view).first().total for view in views]

    staged = warehouse.stage(PLAIN, rows(("b", FEB, 20)), replacing=[202402])
    assert read_totals() == [3, 3]
    warehouse.publish(staged)
    assert read_totals() == [21, 3]
    catalog.stored_view("kept", query)
    assert read_totals() == [21, 21]


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    versioned_folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_folder.current()
    with versioned_folder.replacement() as folder:
        (folder / "content").create_text("first")
    with pytest.raises(InterruptedError), versioned_folder.replacement() as folder:
        (folder / "content").create_text("half")
        raise InterruptedError
    assert (
        VersionedFolder(spark, str(tmp_path)).current() / "content"
    ).read_text() == "first"


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_scratch_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(2)).count() == 2
        scratch_dir = Path(scratch.path("anything")).parent
    assert scratch_dir.parent == checkpoint_dir and not scratch_dir.exists()
    assert other_scratch_df.count() == 3


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
