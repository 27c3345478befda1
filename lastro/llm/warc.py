"""Read and write web archives (WARC) as a table of record chunks.

A payload of any size is stored as rows keyed by record id and chunk number. Archives are streamed
to and from these rows, so neither a task nor a Spark row ever has to hold a whole record in
memory.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lastro.folders import Location, materialize
from lastro.functions.lineage import name_based_uuid
from lastro.llm.warc_format import SOURCE_ID_FIELD, read_records, write_record
from lastro.operators.joins import lookup
from lastro.sources.files import create_file, list_files, open_file

CHUNK_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20
_BASE32_SHA1 = "^sha1:([A-Z2-7]{32})$"
_HEADER_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "last": pa.bool_(),
        "headers": _HEADER_FIELDS_TYPE,
        "http": pa.struct({"first_line": pa.string(), "headers": _HEADER_FIELDS_TYPE}),
        "problem": pa.string(),
    }
)


def chunk_pages(
    pages_df: DataFrame,
    captured: datetime,
    content_type: str = "text/html; charset=utf-8",
    revisit_from_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Build headers and chunks for ``write_archives`` from pages with integer id, url and payload.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the
    largest id becomes the response record and the others become revisit records. Null ids sort
    first, a null payload is treated as empty and a null url becomes about:blank. Record ids are
    derived from the row's content, so duplicate rows map to one record.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    pages_df = pages_df.select(
        F.col("id").cast("long"), "url", payload.alias("payload")
    )
    record_uuid = name_based_uuid("id", "url", F.xxhash64("payload"))
    record_id = F.format_string("<urn:uuid:%s>", record_uuid)
    pages_df = pages_df.withColumns(
        {"record_id": record_id, "size": F.octet_length("payload")}
    )

    chunk_no = F.expr(f"explode(sequence(0, greatest(size - 1, 0) DIV {chunk_bytes}))")
    data = F.expr(
        f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes}) AS data"
    )
    chunks_df = pages_df.withColumn("chunk_no", chunk_no).select(
        "record_id", "chunk_no", data
    )

    # SHA-1 collisions can be forged, so payloads must also match on a second hash.
    content_key = F.struct(
        F.unhex(F.sha1("payload")).alias("sha1"), F.xxhash64("payload"), "size"
    )
    records_df = materialize(
        pages_df.select("record_id", "id", "url", content_key.alias("content"))
    )
    large_records_df = records_df.where(F.col("content.size") >= revisit_from_bytes)
    response_id = F.max(F.struct("id", "record_id"))["record_id"].alias("response")
    headers_df = lookup(
        records_df, large_records_df.groupBy("content").agg(response_id), "content"
    ).select(
        "record_id",
        "id",
        "url",
        F.lit(captured.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        F.lit(content_type).alias("content_type"),
        F.col("content.size").cast("long").alias("payload_bytes"),
        "content.sha1",
        F.nullif("response", "record_id").alias("refers_to"),
    )
    return headers_df, chunks_df


def write_archives(
    headers_df: DataFrame, chunks_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write gzipped archives to a new or empty shared directory and return the file listing.

    The inputs use the schemas returned by ``chunk_pages``. Each task writes one file atomically,
    and a retried task produces the same file. Duplicate rows are written once, and chunks without
    a header are dropped.
    """
    target = Location(headers_df.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(output_dir)
    target.create_folder()
    uri = target.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_rows(batch))
        if (first_row := next(rows, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        with create_file(uri, file_name) as out:
            for _, record_rows in groupby(
                chain([first_row], rows), key=lambda row: row["record_id"]
            ):
                parts = (
                    next(group)
                    for _, group in groupby(
                        record_rows, key=lambda row: row["chunk_no"]
                    )
                )
                if header := next(parts)["header"]:
                    write_record(out, header, (part["data"] for part in parts))
        yield pa.record_batch({"name": [file_name]})

    # Header rows have a null chunk_no, so they sort before their chunks.
    parts_df = headers_df.select(
        "record_id", F.struct("*").alias("header")
    ).unionByName(
        chunks_df.select("record_id", "chunk_no", "data"), allowMissingColumns=True
    )
    sorted_df = parts_df.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    sorted_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    return list_files(headers_df.sparkSession, uri)


def read_chunks(files_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the plain or gzipped archives listed in the ``path`` column into a chunk table.

    Returns path, record_id, chunk_no (0-based), data, bytes_so_far and digest_so_far (the running
    length and base32 SHA-1 of the payload through this chunk). A record's ``last`` chunk also has
    its ``headers``, keyed by lowercase name, and ``http``, the first line and headers of any HTTP
    message. An empty payload yields one empty chunk. A corrupt archive yields its chunks up to the
    error, followed by a row with ``last`` and ``problem`` set.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                rows = read_records(file, chunk_bytes)
                yield from _to_record_batches({"path": path, **row} for row in rows)

    paths_df = materialize(files_df.select("path").dropna().distinct())
    partitioned_df = paths_df.repartitionByRange(max(1, paths_df.count()), "path")
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))


def describe_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, resolving revisits to their original records.

    The output columns are path, record_id, record_type, id, url, refers_to (the id of the revisited
    record), payload_bytes and payload_digest (of the full payload as read), and problem.
    ``problem`` is null unless the archive is corrupt, the revisited record is missing or the
    computed digest does not match the declared one.
    """
    headers = F.col("headers")
    records_df = chunks_df.where("last").select(
        "path",
        "record_id",
        headers["warc-type"].alias("record_type"),
        headers[SOURCE_ID_FIELD.lower()].try_cast("long").alias("id"),
        headers["warc-target-uri"].alias("url"),
        F.when(headers["warc-type"] == "revisit", headers["warc-refers-to"]).alias(
            "original"
        ),
        F.regexp_extract(headers["warc-payload-digest"], _BASE32_SHA1, 1).alias(
            "declared"
        ),
        F.struct("bytes_so_far", "digest_so_far").alias("own"),
        "problem",
    )
    records_df = materialize(records_df)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals_df = records_df.where(~is_revisit & F.isnull("problem"))
    originals_df = originals_df.groupBy(F.col("record_id").alias("original"))
    originals_df = originals_df.agg(F.max(F.struct("id", "own")).alias("found"))
    payload = F.when(is_revisit, F.col("found.own")).otherwise(F.col("own"))
    problem = F.coalesce(
        "problem",
        F.when(is_revisit & F.isnull("found"), "the revisited record is missing"),
        F.when(
            ~F.col("declared").isin("", payload["digest_so_far"]), "the digest differs"
        ),
    )
    return lookup(records_df, originals_df, "original").select(
        "path",
        "record_id",
        "record_type",
        "id",
        "url",
        F.col("found.id").alias("refers_to"),
        payload["bytes_so_far"].alias("payload_bytes"),
        payload["digest_so_far"].alias("payload_digest"),
        problem.alias("problem"),
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 64):
        yield from batch.slice(start, 64).to_pylist()


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("data", b"")) + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
