"""Context-tree weighting (CTW) over byte n-gram counts, implemented with aggregations and joins.

The model follows Willems, Shtarkov and Tjalkens (1995). A symbol is a byte or the end-of-text
marker, and is decomposed into binary decisions: an end-of-text flag followed by eight bits. Each
decision has a context tree, from the empty context to the last ``depth`` symbols. Every node
predicts with the Krichevsky-Trofimov (KT) estimator and is mixed with its children, weighted by
the likelihood each assigns to the training text.

A ``gram`` packs a symbol into its lowest nine bits and the preceding symbols into the higher bits.
A ``node`` packs a context the same way, with the decisions so far in place of the symbol. Dropping
its oldest symbol gives the parent, so no key has more than 257 children.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.folders import Scratch, materialize

SYMBOL_BITS = 9
MAX_DEPTH = 63 // SYMBOL_BITS - 1
# Terminates each text and pads the context before its first byte.
END = 256


def extract_ngrams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for each byte and end-of-text marker, and the count per text."""
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    end_offsets = np.cumsum(lengths)
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16)
    symbols[end_offsets - 1] = END
    ngrams = symbols.astype(np.int64)
    for lag in range(1, depth + 1):
        symbols = np.roll(symbols, 1)
        symbols[end_offsets - lengths] = END
        ngrams |= np.left_shift(symbols, SYMBOL_BITS * lag, dtype=np.int64)
    return ngrams, lengths


def compute_ctw_log_probs(counts: DataFrame, depth: int) -> DataFrame:
    """Compute ``log10_p`` for each distinct ``gram``, given its training count ``n``.

    This is the log probability of the symbol given its context under the trained CTW model. To
    score an unseen n-gram, include it with a count of 0.
    """
    with Scratch(counts.sparkSession) as scratch:
        decisions = _explode_binary_decisions(scratch.keep(counts.select("gram", "n")))
        leaves = decisions.groupBy("node").agg(
            F.sum(F.expr("n * (1 - bit)")).alias("zeros"),
            F.sum(F.expr("n * bit")).alias("ones"),
        )
        levels = [
            scratch.keep(
                leaves.withColumns(
                    {"weighted": _log_kt_probability(), "trust": F.lit(1.0)}
                )
            )
        ]
        for level in reversed(range(depth)):
            levels.insert(0, scratch.keep(_aggregate_to_parents(levels[0], level)))

        mixture = _mix_estimates(
            levels[0].selectExpr("*", "0D AS p0", "0D AS p1", "1D AS rest")
        )
        for level, nodes in enumerate(levels[1:]):
            parents = mixture.withColumnRenamed("node", "parent")
            mixture = _mix_estimates(
                nodes.withColumn("parent", _ancestor(level)).join(parents, "parent")
            )
        log_prob = F.log10(F.expr("IF(bit = 1, p1, p0)"))
        by_ngram = decisions.join(mixture, "node").groupBy("gram")
        return materialize(by_ngram.agg(F.sum(log_prob).alias("log10_p")))


def _explode_binary_decisions(counts: DataFrame) -> DataFrame:
    """Explode each n-gram's symbol into one row per binary decision, with ``node`` and ``bit``."""
    top_bit, radix = SYMBOL_BITS - 1, 1 << SYMBOL_BITS
    bit_positions = f"sequence({top_bit}, IF(gram % {radix} = {END}, {top_bit}, 0))"
    # A leading 1 bit encodes the number of decisions made so far.
    bit_prefix = f"shiftright({radix} + gram % {radix}, place + 1)"
    return counts.selectExpr("*", f"explode({bit_positions}) AS place").selectExpr(
        "gram",
        "n",
        f"gram - gram % {radix} + {bit_prefix} AS node",
        "getbit(gram, place) AS bit",
    )


def _ancestor(level: int) -> Column:
    """Return the node key with its context truncated to the last ``level`` symbols."""
    return F.col("node") % (1 << SYMBOL_BITS * (level + 1))


def _aggregate_to_parents(children: DataFrame, level: int) -> DataFrame:
    """Aggregate nodes into their parents and compute each parent's ``weighted`` log probability.

    The weighted probability is the mean of the node's KT estimate and the product of its children's
    weighted probabilities. ``trust`` is the mixing weight: the KT estimate's share of that mean.
    """
    sums = children.groupBy(_ancestor(level).alias("node")).sum(
        "zeros", "ones", "weighted"
    )
    nodes = sums.toDF("node", "zeros", "ones", "split").withColumn(
        "own", _log_kt_probability()
    )
    log_sum_exp = F.expr("greatest(own, split) + log1p(exp(-abs(own - split)))")
    mixing_weight = F.expr("1 / (1 + exp(split - own))")
    return nodes.select(
        "node",
        "zeros",
        "ones",
        (log_sum_exp - math.log(2)).alias("weighted"),
        mixing_weight.alias("trust"),
    )


def _mix_estimates(nodes: DataFrame) -> DataFrame:
    """Add each node's estimates to its ancestors', scaled by ``trust`` and remaining weight ``rest``."""
    return nodes.selectExpr(
        "node",
        "p0 + rest * trust * (zeros + 0.5D) / (zeros + ones + 1) AS p0",
        "p1 + rest * trust * (ones + 0.5D) / (zeros + ones + 1) AS p1",
        "rest * (1 - trust) AS rest",
    )


def _log_kt_probability() -> Column:
    """Return the log KT probability of a node's zeros and ones, which is order-independent."""
    zeros = F.col("zeros").cast("double")
    ones = F.col("ones").cast("double")
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series at x + 8, where it is accurate to nine decimals."""
    shifted = x + 8
    series = (
        1 / 12 - (1 / 360 - 1 / 1260 / (shifted * shifted)) / (shifted * shifted)
    ) / shifted
    stirling = (
        (shifted - 0.5) * F.log(shifted) - shifted + math.log(2 * math.pi) / 2 + series
    )
    return stirling - F.log(math.prod(x + offset for offset in range(8)))
