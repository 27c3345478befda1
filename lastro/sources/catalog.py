"""Register warehouse tables and derived views in the Spark SQL catalog."""

from pyspark.sql import DataFrame

from lastro.model import raw, refined, trusted
from lastro.model.descriptions import COLUMN_DESCRIPTIONS
from lastro.model.table import Field, Table
from lastro.operators.shaping import empty_table_sql
from lastro.sources.layout import (
    BUCKET,
    FIRST_PERIOD,
    LAST_PERIOD,
    PERIOD,
    is_partitioned,
    partition_name,
)
from lastro.sources.parquet import build_glob_pattern, quote_sql_string
from lastro.sources.warehouse import Warehouse

MARTS = "marts"
LAYERS = {
    "raw": "Deliveries exactly as received",
    "trusted": "Typed, validated and linked data, with history",
    "refined": "The star schema for reports and models",
    MARTS: "Live and stored views",
}
DECLARED_TABLES = (
    *(raw.STORED_FEEDS[feed] for feed in raw.TABLES),
    *trusted.TABLES,
    *refined.TABLES,
)


class SqlCatalog:
    """A catalog with one database per layer, named ``<prefix><layer>``, as in ``FROM raw.areas``.

    Each table is registered as a view over the files of its current version. The view is replaced
    atomically whenever this warehouse instance publishes the table. Its last column, ``period`` or
    ``bucket``, is the partition column. Partition pruning applies to filters on that column, on the
    date the table is partitioned by or on a fact's ``tempo_sk``, and to equality filters on the
    bucketing key. Within a partition, data skipping applies to the sort or clustering columns.
    """

    def __init__(self, warehouse: Warehouse, prefix: str = ""):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.prefix = prefix
        self._registered: set[str] = set()
        warehouse.on_publish.append(self._follow)

    def name(self, table: Table) -> str:
        return self.prefix + table.full_name

    def register(self, *tables: Table) -> None:
        """Register tables, by default all 25 across the three layers. This is idempotent."""
        tables = tables or DECLARED_TABLES
        for layer in {table.layer for table in tables}:
            self._create_database(layer)
        for table in tables:
            self._registered.add(table.full_name)
            self._follow(table)

    def live_view(self, name: str, query: str) -> str:
        """Create a view that always reflects the current tables, and return its qualified name."""
        self._create_database(MARTS)
        full_name = f"{self.prefix}{MARTS}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {full_name} AS {query}")
        return full_name

    def stored_view(self, name: str, query: str) -> str:
        """Materialize a query as a view and return its qualified name. Each call is a full refresh.

        For counts and sums, an ``AggregateView`` supports incremental refresh.
        """
        result_df = self.spark.sql(query)
        fields = tuple(Field(column, dtype) for column, dtype in result_df.dtypes)
        table = Table(MARTS, name, "A stored query result", fields)
        self.warehouse.write(table, result_df)
        self.register(table)
        return self.name(table)

    def scan(self, table: Table) -> DataFrame:
        """Return all rows and declared columns of a registered table."""
        return self.spark.sql(
            f"SELECT {', '.join(table.columns)} FROM {self.name(table)}"
        )

    def _create_database(self, layer: str) -> None:
        location = quote_sql_string((self.warehouse.root / layer).uri)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer}"
            f" COMMENT {quote_sql_string(LAYERS.get(layer, layer))} LOCATION {location}"
        )

    def _follow(self, table: Table) -> None:
        if table.full_name not in self._registered:
            return
        comments = {name: COLUMN_DESCRIPTIONS.get(name, "") for name in table.columns}
        if is_partitioned(table):
            comments[partition_name(table)] = self._describe_partition(table)
        columns_ddl = ", ".join(
            f"{name} COMMENT {quote_sql_string(text)}"
            for name, text in comments.items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(table)} ({columns_ddl})"
            f" COMMENT {quote_sql_string(table.comment)} AS {self._query(table, list(comments))}"
        )

    def _query(self, table: Table, columns: list[str]) -> str:
        """Build the query for a table's view in a form that allows partition pruning."""
        layout = self.warehouse.layout_of(table)
        parts = self.warehouse.version(table).parts
        select_clause = f"SELECT {', '.join(columns)} FROM"
        if not parts:
            return f"{select_clause} (SELECT *, 0 {partition_name(table)} FROM ({empty_table_sql(table)}))"
        data_dir = self.warehouse.data_folder(table)
        path_glob = build_glob_pattern(data_dir, [path for path, _ in parts]).replace(
            "`", "``"
        )
        scan_sql = f"{select_clause} parquet.`{path_glob}` WITH ('basePath' = {quote_sql_string(data_dir.qualified())})"
        if table.bucket_of:
            # This predicate is always true, but lets Spark infer a bucket filter from "id = value".
            return f"{scan_sql} WHERE {BUCKET} = {layout.bucket_sql(table.bucket_of)}"
        if table.daily or not table.period_of or table[table.period_of].type != "date":
            return scan_sql

        # Select the date from a fifty-year calendar to enable dynamic partition pruning: Spark
        # applies date filters to the calendar and reads only the periods that remain.
        calendar_cols = {
            table.period_of: "days.day",
            refined.DIM_TIME.key: "days.number",
        }
        join_sql = (
            f"SELECT /*+ BROADCAST(days) */ {', '.join(calendar_cols.get(c, f't.{c}') for c in columns)}"
            f" FROM ({scan_sql}) t JOIN ({layout.days_sql()}) days"
            f" ON t.{PERIOD} = days.{PERIOD} AND t.{table.period_of} = days.day"
        )
        if all(FIRST_PERIOD < period < LAST_PERIOD for _, period in parts):
            return join_sql
        return f"{join_sql} UNION ALL {scan_sql} WHERE {PERIOD} IN ({FIRST_PERIOD}, {LAST_PERIOD})"

    def _describe_partition(self, table: Table) -> str:
        layout = self.warehouse.layout_of(table)
        if table.bucket_of:
            description = layout.bucket_sql(table.bucket_of)
        elif table.daily:
            description = f"{table.period_of} as yyyyMMdd"
        else:
            description = (
                f"the {layout.months}-month period of {table.period_of}, as yyyyMM"
            )
        return (
            f"The row's folder: {description}. Select by it to skip the other folders"
        )
