"""Fault injection that interrupts a load at a chosen point to simulate a cluster failure."""

from contextlib import contextmanager

import pytest

from lastro.model.table import Table
from lastro.sources.warehouse import Warehouse


@contextmanager
def stopping_after(warehouse: Warehouse, table: Table):
    """Inject a failure right after ``table`` is published, and assert that the block raises it."""

    def fail_on_publish(published_table: Table) -> None:
        if published_table is table:
            raise InterruptedError("stopped by the test")

    warehouse.on_publish.append(fail_on_publish)
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        warehouse.on_publish.remove(fail_on_publish)
