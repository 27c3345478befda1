import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastro.llm import queries
from lastro.llm.token_counts import TokenFormat, count_tokens
from lastro.sources.files import list_files
from tests.llm.corpus import sorted_rows, edge_case_rows
from tests.support.deliveries import make_df


def reference_document_spans(name, ids, separators):
    ends = [index for index, token in enumerate(ids) if token in separators]
    if ids and ids[-1] not in separators:
        ends.append(len(ids))
    spans = zip([0, *(end + 1 for end in ends)], ends)
    return [
        (name, n, start, end - start, end < len(ids))
        for n, (start, end) in enumerate(spans)
    ]


def rows_by_file_name(counts_df):
    return sorted_rows(counts_df.withColumn("path", F.substring_index("path", "/", -1)))


@pytest.mark.parametrize(
    "form, block_tokens",
    [
        (TokenFormat([257]), 1),
        (TokenFormat([257]), 64),
        (TokenFormat([257, 70_000], ">u4", header_bytes=10), 7),
        (TokenFormat([257]), 1 << 23),
    ],
)
def test_merges_documents_across_blocks_of_any_size(
    spark, tmp_path, form, block_tokens
):
    separator = form.separators[-1]
    # Token 256 followed by 1 contains the bytes of separator 257 across the token boundary.
    files = {
        "mixed ç%20.bin": random.Random(1).choices(
            [*form.separators, *[256, 1] * 9], k=900
        ),
        "long.bin": [*[5] * 700, separator],
        "only-separators.bin": [separator] * 70,
        "no-separator.bin": [9] * 130,
        "empty.bin": [],
    }
    for name, ids in files.items():
        trailing_byte = b"\x01" if name == "long.bin" else b""
        content = (
            b"\x01" * form.header_bytes
            + np.array(ids, form.dtype).tobytes()
            + trailing_byte
        )
        (tmp_path / name).write_bytes(content)
    files_df = list_files(spark, str(tmp_path))
    invalid_df = spark.createDataFrame(
        [(None, 8), ("nowhere", None)], files_df.schema.simpleString()
    )
    input_df = (
        files_df.union(files_df).union(invalid_df).withColumn("block", F.lit("extra"))
    )
    expected = [
        row
        for name, ids in files.items()
        for row in reference_document_spans(name, ids, form.separators)
    ]
    assert rows_by_file_name(count_tokens(input_df, form, block_tokens)) == sorted_rows(
        expected
    )


def test_handles_many_documents_in_one_block(spark, tmp_path):
    ids = [3, 0] * 70_000
    np.array(ids, "<u2").tofile(tmp_path / "short.bin")
    counts_df = count_tokens(list_files(spark, str(tmp_path)), TokenFormat([0]))
    assert rows_by_file_name(counts_df) == sorted_rows(
        reference_document_spans("short.bin", ids, [0])
    )


def test_empty_folder_returns_no_documents(spark, tmp_path):
    assert count_tokens(list_files(spark, str(tmp_path)), TokenFormat([0])).count() == 0


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_job_maps_every_document_to_its_doc_id(spark, tmp_path, rows):
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    doc_index = []
    for file, file_docs in (("a.bin", encoded[::2]), ("b.bin", encoded[1::2])):
        np.array([n for _, text in file_docs for n in (*text, 256)], "<u2").tofile(
            tmp_path / file
        )
        doc_index += [
            (doc_id, file, position, "extra")
            for position, (doc_id, _) in enumerate(file_docs)
        ] * 2
    doc_index = make_df(
        spark, "doc_id long, file string, document long, n_tokens string", doc_index
    )
    counts_df = queries.token_counts(
        list_files(spark, str(tmp_path)), TokenFormat([256]), doc_index
    )
    assert sorted_rows(counts_df) == sorted_rows(
        (doc_id, len(text), True) for doc_id, text in encoded
    )
