"""Vectorised steps that several operators take inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b"\t\n\x0b\x0c\r "


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs whose sizes add up to at most ``limit``, or hold a single item."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        fitting = int(
            np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        )
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """``bounded_slices`` by the bytes of texts that are not null."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every position within the ranges, as the arrays (number of its range, position)."""
    owners = np.repeat(np.arange(len(starts)), lengths)
    shifts = starts - (np.cumsum(lengths) - lengths)
    return owners, np.arange(len(owners)) + shifts[owners]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """A mask of the rows whose keys differ from those of the row before."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of values, which may be empty."""
    sums = np.zeros(len(lengths), values.dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(values, (np.cumsum(lengths) - lengths)[filled])
    return sums


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of binary texts, end to end and with A-Z in lower case, and their number by text.

    A word is a run of bytes other than the separators, which must include all white space.
    """
    blanks = bytes.maketrans(separators, b" " * len(separators))
    blanked = [text.lower().translate(blanks).strip() for text in texts.to_pylist()]
    blanked = pa.array([text or None for text in blanked], pa.large_binary())
    words = pc.ascii_split_whitespace(blanked.view(pa.large_string()))
    counts = pc.list_value_length(words).fill_null(0).to_numpy().astype(np.int64)
    return words.flatten().view(pa.large_binary()), counts
