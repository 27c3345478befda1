"""End-to-end CLI tests, from synthetic exports and raw tables to balances."""

import json

import pytest

from lastro import cli
from lastro.model import raw
from tests.support.deliveries import make_delivery, masters, write_raw_tables


@pytest.fixture
def run(spark, tmp_path, capsys, settings):
    # The CLI sets the time zone on the Spark session, which is shared with other tests.
    settings({"spark.sql.session.timeZone": "UTC"})

    def run_cli(*args: str) -> str:
        assert (
            cli.main(["--root", str(tmp_path / "warehouse"), "--buckets", "2", *args])
            == 0
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_ingested_files_update_balances_despite_old_timestamps(tmp_path, run):
    def write_landing_files(name: str, *deliveries) -> None:
        for feed, row in deliveries:
            (tmp_path / "landing" / feed.name).mkdir(parents=True, exist_ok=True)
            payload = json.dumps({f"select * from {feed.name}": [row]}, default=str)
            (tmp_path / "landing" / feed.name / f"{name}.json").write_text(payload)

    ingest_args = ("ingest", str(tmp_path / "landing"), "--system", "ERP")
    write_landing_files("first", *masters(), make_delivery(raw.TRANSACTIONS))
    assert "|moedas/first.json|moedas|unknown_table|1|" in run(*ingest_args)
    totals = run("load", "--calendar", "2024-03-01", "2024-03-05")
    assert "|fact_transacoes_financeiras|1|0|100.00|" in totals
    assert "|fact_saldos_diarios|0|0|0.00|" in totals

    write_landing_files(
        "second", make_delivery(raw.RECEIPTS, at="2001-01-01", valor_recebido="40,00")
    )
    assert "first.json" not in run(*ingest_args, "--load")
    assert "|fact_saldos_diarios|2|0|80.00|" in run("load")


def test_load_picks_up_late_arriving_rows(tmp_path, run, monkeypatch):
    def load(*deliveries) -> str:
        input_dir = write_raw_tables(tmp_path / "input", list(deliveries))
        return run(
            "load", "--input", input_dir, "--calendar", "2024-03-01", "2024-03-05"
        )

    initial_batch = [
        *masters(),
        make_delivery(raw.HOLIDAYS),
        make_delivery(raw.TRANSACTIONS, "1", "2024-06-02"),
    ]
    assert "|fact_transacoes_financeiras|1|0|100.00|" in load(*initial_batch)
    timestamps = {"2": "2024-06-02", "3": "2024-06-01"}
    late_batch = [
        make_delivery(raw.TRANSACTIONS, id, at) for id, at in timestamps.items()
    ]
    assert "|fact_transacoes_financeiras|3|0|300.00|" in load(
        *initial_batch, *late_batch
    )
    assert "|2024-03-01|1|BRL|3|300.00|" in run("refresh")
    assert "|2024-06-02|2|200.00|3|300.00|" in run("revisions", "2024-06-30")
    assert "|100.00|published|" in run("trace", "003")
    view = "marts.resultado_mensal_armazenado"
    count_query = f"select n_rows from {view} join refined.dim_tempo on eh_feriado"
    assert "|3|" in run("sql", count_query)

    compact_output = run("compact", "--rows", "99")
    assert "|raw.transacoes_financeiras|2|1|" in compact_output
    assert "|refined.fact_transacoes_financeiras|2|1|" in compact_output
    assert "|fact_transacoes_financeiras|3|0|300.00|" in run("load")
    assert "|3|" in run("sql", count_query)

    assert "|trusted.fornecedores_clientes|4|" in run("split", "--masters", "4")
    monkeypatch.setenv(cli.SECRET_ENV_VAR, "made up for the test")
    assert (
        run("release", str(tmp_path / "release")).count(
            "|100.00|0.00|NULL|NULL|NULL|3|"
        )
        == 3
    )
