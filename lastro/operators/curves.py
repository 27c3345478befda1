"""Hilbert curve clustering, which preserves locality across several columns at once.

A lexicographic sort supports data skipping on the leading column only. In Hilbert order, adjacent
rows span a narrow range of every column: with three columns, a value appears in about n^(2/3) of
n row groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.operators.skipping import sql_literal

COORDINATE_BITS = 8
_SAMPLE_ROWS = 8 << COORDINATE_BITS


def with_hilbert_index(
    df: DataFrame, columns: Sequence[str], index_col: str, n_rows: int | None = None
) -> DataFrame:
    """Add each row's Hilbert index over the given string columns. Pass ``n_rows`` to skip a count.

    A value's coordinate is its rank among the quantiles of a sample. This preserves sort order,
    which min/max statistics rely on, and allocates coordinates in proportion to frequency.
    """
    values_df = df.select(*(F.col(name).cast("binary") for name in columns)).dropna()
    n_rows = values_df.count() if n_rows is None else n_rows
    sample = values_df.sample(min(1.0, _SAMPLE_ROWS / max(n_rows, 1)), seed=0).collect()
    ranks = {
        f"_rank_{c}": (c, sorted(values)) for c, values in zip(columns, zip(*sample))
    }
    ranked_df = df.withColumns(dict.fromkeys(ranks, F.lit(0)))
    for bit in reversed(range(COORDINATE_BITS)):
        ranked_df = ranked_df.withColumns(
            {r: _refine_rank(r, bit, *args) for r, args in ranks.items()}
        )
    return ranked_df.select(
        *df.columns,
        F.expr(hilbert_sql(list(ranks) or ["0"], COORDINATE_BITS)).alias(index_col),
    )


def hilbert_bucket(index_col: str, dimensions: int, n_buckets: int) -> Column:
    """Map a Hilbert index to one of ``n_buckets`` equal-width ranges of the curve."""
    return F.shiftright(F.col(index_col) * n_buckets, COORDINATE_BITS * dimensions)


def hilbert_sql(coordinates: Sequence[str], bits: int) -> str:
    """Build the SQL for the Hilbert index of a point whose coordinates are below 2^bits.

    The loop is unrolled because Spark does not generate code for a loop over an array.
    """
    transitions = _build_transition_table(len(coordinates))
    n_corners = 1 << len(coordinates)
    n_states = len(transitions) // n_corners
    table_sql = f"CAST(split('{','.join(map(str, transitions))}', ',') AS array<int>)"
    state, index = "0", "0L"
    for bit in reversed(range(bits)):
        corner = " + ".join(
            f"getbit({coord}, {bit}) * {1 << n}" for n, coord in enumerate(coordinates)
        )
        transition = f"{table_sql}[{state} * {n_corners} + ({corner})]"
        state = f"{transition} % {n_states}"
        index = f"({index}) * {n_corners} + {transition} DIV {n_states}"
    return index


def _refine_rank(rank_col: str, bit: int, column: str, sample: list[bytes]) -> Column:
    """Apply one binary search step over the quantiles of a sorted sample."""
    midpoints = range(1 << bit, 1 << COORDINATE_BITS, 2 << bit)
    bounds = ", ".join(
        sql_literal(sample[n * len(sample) >> COORDINATE_BITS]) for n in midpoints
    )
    return F.expr(f"{rank_col} * 2 + IF({column} >= array({bounds})[{rank_col}], 1, 0)")


def _build_transition_table(dimensions: int) -> list[int]:
    """Map each (state, cube corner) pair to ``visit_order * n_states + next_state``.

    A state encodes the corner and the axis by which the curve enters a cube, as in Hamilton and
    Rau-Chaplin, "Compact Hilbert Indices" (2008).
    """
    n_corners = 1 << dimensions
    n_states, transitions = n_corners * dimensions, {}

    def rotated_gray_code(number: int, axis: int) -> int:
        shifted = (number ^ number >> 1) << (axis + 1) % dimensions
        return (shifted | shifted >> dimensions) % n_corners

    for state in range(n_states):
        entry, axis = divmod(state, dimensions)
        for visit_order in range(n_corners):
            odd_index = max(visit_order - 1, 0) | 1
            axis_offset = (
                (odd_index ^ odd_index + 1).bit_length() - 1 if visit_order else 0
            )
            next_entry = entry ^ rotated_gray_code(odd_index - 1, axis)
            next_state = next_entry * dimensions + (axis + axis_offset + 1) % dimensions
            transitions[state, entry ^ rotated_gray_code(visit_order, axis)] = (
                visit_order * n_states + next_state
            )
    return [transitions[key] for key in sorted(transitions)]
