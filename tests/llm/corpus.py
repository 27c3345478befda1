"""Small synthetic corpora for the tests."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ção".split()

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """key _key KEY_ origin at chunk position copies size weight rank score label fingerprint
    found mentions block pack id vector cell record_id path count c0""".split()


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, ties and duplicates."""
    return [
        (901, None, "a"),
        (902, "", "a"),
        (903, " \t\r\n\x0b\x0c", None),
        (904, "Ünïcode É ß İ   no break \x1c \x00 😀 UPPER", "é"),
        (905, random_text(905, 70_000), "b"),
        (906, "one", "b"),
        (907, "twice the same row", "c"),
        (907, "twice the same row", "c"),
        (908, "twice the same row", None),
        (None, "a row without an id", "c"),
        (-(2**62), "x" * 200_000, "a"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicting: bool = True
) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, source]), with optional conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in rows], _DOCUMENTS_SCHEMA
    )
    docs = spark.createDataFrame(table).repartition(3, "doc_id")
    return docs.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if add_conflicting}
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def sorted_rows(rows) -> list[tuple]:
    """Convert rows or a DataFrame to a list of tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def run_sql(statement: str, folder: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark", "labels", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).fetchall()
