from datetime import date, datetime

import pytest

from lastro.model import raw, refined, trusted
from lastro.model.descriptions import COLUMN_DESCRIPTIONS
from lastro.model.run import Calendar, Run, utc_datetime
from lastro.sources.catalog import DECLARED_TABLES

CONSTRAINED_TABLES = (*trusted.TABLES, *refined.TABLES)


def test_each_layer_has_expected_table_count():
    assert (len(raw.TABLES), len(trusted.TABLES), len(refined.TABLES)) == (7, 8, 10)


def test_all_key_and_check_constraints_are_declared():
    fields = [field for table in CONSTRAINED_TABLES for field in table.fields]
    assert sum(table.key is not None for table in CONSTRAINED_TABLES) == 18
    assert sum(field.parent is not None for field in fields) == 30
    assert sum(bool(field.allowed) for field in fields) == 16
    assert sum(bool(field.between) for field in fields) == 5


@pytest.mark.parametrize("table", DECLARED_TABLES, ids=repr)
def test_table_definition_references_only_its_own_columns(table):
    referenced_cols = {
        table.key,
        table.amount,
        table.period_of,
        *table.grain,
        *table.order,
        *table.unaudited,
    }
    assert referenced_cols - {None} <= set(table.columns)
    assert len(set(table.columns)) == len(table.columns)
    assert set(table.columns) <= COLUMN_DESCRIPTIONS.keys()


def test_tables_are_listed_after_their_parents_in_the_same_layer():
    for position, table in enumerate(CONSTRAINED_TABLES):
        for field in table.foreign_keys:
            assert field.parent in CONSTRAINED_TABLES[:position]
            assert field.parent.layer == table.layer


def test_salary_is_excluded_from_trusted_and_refined_layers():
    assert not any("salario" in table.columns for table in CONSTRAINED_TABLES)


def test_run_requires_uuid_and_timezone_aware_time():
    assert Run(time=utc_datetime(2024, 5, 6, 23)).day == date(2024, 5, 6)
    for invalid_kwargs in (
        {"batch_id": "7"},
        {"batch_id": "0" * 32},
        {"time": datetime(2024, 1, 1)},
    ):
        with pytest.raises(ValueError):
            Run(**invalid_kwargs)


def test_calendar_lists_month_ends_and_round_trips_through_string():
    calendar = Calendar(date(2024, 1, 15), date(2024, 3, 30))
    assert calendar.month_ends == [date(2024, 1, 31), date(2024, 2, 29)]
    assert Calendar.from_span(calendar.span) == calendar
    with pytest.raises(ValueError):
        Calendar(date(2024, 1, 2), date(2024, 1, 1))
