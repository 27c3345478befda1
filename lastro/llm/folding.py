"""Streaming folds that process each group's rows in order without loading the group into memory."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 1024


def fold_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    fold_func: Callable[[Iterator[dict]], Iterable[dict]],
    result_schema: StructType | str,
) -> DataFrame:
    """Stream each group's sorted rows through ``fold_func`` and add the group key to its results.

    Each group is processed by a single task, so pass summaries of bounded chunks, not raw data.
    """
    parsed_schema = (
        StructType.fromDDL(result_schema)
        if isinstance(result_schema, str)
        else result_schema
    )
    schema = StructType([df.schema[key], *parsed_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for record in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        groups = groupby(records, itemgetter(key))
        results = (
            {**result, key: key_value}
            for key_value, group in groups
            for result in fold_func(group)
        )
        while output_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(fold_partition, schema)
    )


def concat_sha256(df: DataFrame, key: str, separator: str) -> DataFrame:
    """Compute each key's ``sha256`` over its ``text`` values, concatenated in ``part`` order."""

    def hash_group(group: Iterator[dict]) -> Iterator[dict]:
        hasher = hashlib.sha256(next(group)["text"])
        for row in group:
            hasher.update(separator.encode() + row["text"])
        yield {"sha256": hasher.hexdigest()}

    encoded = df.selectExpr(key, "part", "binary(text) AS text")
    return fold_groups(encoded, key, ["part"], hash_group, "sha256 string")
