"""Execution context for a job: its input feeds, warehouse and run metadata."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lastro.folders import Scratch
from lastro.model import raw
from lastro.model.run import Calendar, Run
from lastro.plans.ledger import RawLedger
from lastro.sources.catalog import SqlCatalog
from lastro.sources.feeds import Feeds
from lastro.sources.layout import Layout
from lastro.sources.warehouse import Warehouse


class Workspace:
    """A folder of raw tables and a target warehouse. ``layout`` applies only to a new warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        root: str | None = None,
        run: Run | None = None,
        calendar: Calendar | None = None,
        layout: Layout = Layout(),
    ):
        warehouse_root = root or Scratch(spark).path("warehouse")
        self.warehouse = Warehouse(spark, warehouse_root, layout, calendar)
        self.feeds = Feeds.from_folder(spark, folder)
        self.ledger = RawLedger(self.feeds, self.warehouse.calendar)
        self.run = run or Run()
        # Prefix a temporary warehouse's catalog names to avoid colliding with a persistent one.
        self._prefix = "" if root else f"trial_{uuid.uuid4().hex[:8]}_"

    def load(
        self, loader: Callable, feeds: Sequence[raw.Feed] = raw.FEEDS, **options
    ) -> Warehouse:
        """Run ``loader`` on the given feeds. The remaining feeds can be loaded later."""
        loader(self.warehouse, self.feeds.only(*feeds), self.run, **options)
        return self.warehouse

    def catalog(self) -> SqlCatalog:
        return SqlCatalog(self.warehouse, self._prefix)
