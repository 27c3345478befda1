"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame functions.

Each source's documents are concatenated in a seeded random order and repeated up to the epoch
limit. This token stream is split into fixed-size blocks. The block slots of the output (the
"seats" of the apportionment) are allocated to sources by highest quotient. Consecutive slots form
a shard, so each shard has a whole number of blocks from each source and is itself a proportional
mix. Each source fills its slots with consecutive blocks from a seeded starting block, so the
selected range splits at most two of its documents.

No step requires a whole source, or all sources, in a single task. Quotas are computed without
enumerating the blocks, so the cost of a mix does not depend on the block size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.llm.rows import (
    WORD_PATTERN,
    document_key,
    add_row_index,
    unused_column_name,
    word_count,
)
from lastro.operators.joins import lookup
from lastro.operators.ordered import with_running_totals


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    The mix has ``share`` times as many tokens as the corpus and uses each token at most
    ``max_epochs`` times. A source deviates from its target by at most about half of
    ``block_tokens``.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 1024
    shards: int = 24
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or min(self.max_epochs, self.block_tokens, self.shards) < 1:
            raise ValueError(
                "share must not be negative, and the counts must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """Document offsets per source stream (``placed``) and block allocations (``seats``)."""

    recipe: MixConfig
    placed: DataFrame
    seats: DataFrame

    @property
    def block_tokens(self) -> int:
        return self.recipe.block_tokens

    @property
    def documents(self) -> DataFrame:
        """One row per input row, with key, doc_id, source, size, source_size, target and taken."""

        def tokens_before(bound_col: str) -> str:
            return f"({bound_col} DIV cycle * size + least(greatest({bound_col} % cycle - offset, 0), size))"

        return self.placed.selectExpr(
            "key",
            "key.doc_id",
            "stream.source",
            "size",
            "source_size",
            "target",
            f"{tokens_before('closes')} - {tokens_before('opens')} AS taken",
        )

    @property
    def quotas(self) -> DataFrame:
        """The number of ``blocks`` allocated per ``shard`` and ``source``."""
        return self.seats.select("shard", "stream.source", "blocks")

    @property
    def spans(self) -> DataFrame:
        """The document token ranges [start, end) assigned to each shard and slot (``seat``)."""
        block_size = self.block_tokens
        epoch = F.explode(F.sequence(F.lit(0), F.lit(self.recipe.max_epochs)))
        segments = (
            self.placed.withColumn("epoch", epoch)
            .withColumn("first", F.expr("epoch * cycle + offset - opens"))
            .withColumn("low", F.expr("greatest(first, 0)"))
            .withColumn("high", F.expr("least(first + size, closes - opens)"))
            .where("low < high")
            .selectExpr(
                "*",
                f"explode(sequence(low DIV {block_size}, (high - 1) DIV {block_size})) AS turn",
            )
        )
        cumulative = with_running_totals(
            self.seats, [], ["shard", "stream"], {"reach": F.col("blocks")}
        )
        slots = cumulative.withColumn(
            "turn", F.expr("explode(sequence(won - blocks, won - 1))")
        )
        return segments.join(slots, ["stream", "turn"]).selectExpr(
            "shard",
            "reach - won + turn AS seat",
            "key",
            "key.doc_id",
            "stream.source",
            f"greatest(turn * {block_size}, low) - first AS start",
            f"least((turn + 1) * {block_size}, high) - first AS end",
        )


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize the key, source and size of each row in a single pass over ``docs``.

    ``docs`` must have a ``source`` column. ``size`` defaults to the word count. Null or negative
    sizes become 0.
    """
    size = word_count() if size is None else size
    size = F.greatest(size.cast("long"), F.lit(0))
    return materialize(
        docs.select(document_key().alias("key"), "source", size.alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = sizes.select("source").distinct()
    ranked, _ = add_row_index(sources, [F.isnull("source"), "source"], "rank")
    weight = F.get(
        F.lit([float(w) for w in weight_cycle]),
        (F.col("rank") % len(weight_cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix from the output of ``measure_documents`` and a ``source``/``weight`` table.

    The token budget is split among sources by weight. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed to the other sources. Null is treated as a
    regular source. Sources without a positive weight contribute nothing, and multiple weights for
    one source are summed. Documents without tokens are never selected, and duplicate rows count as
    separate documents. Ties between quotients are broken by a seeded hash.
    """
    block_size = config.block_tokens
    capacity = F.ceil(F.col("most") / block_size)
    target_blocks = F.when(
        F.col("target") < F.col("most"), F.col("target") / block_size
    ).otherwise(capacity)
    sources = _compute_source_targets(sizes, weights, config).withColumns(
        {"capacity": capacity, "votes": target_blocks}
    )
    allocations = _apportion_blocks(
        sources.where("votes > 0").select("stream", "votes", "capacity"), config
    )

    # Each source contributes the token range [opens, closes) of its infinitely repeated stream.
    epoch_size = F.greatest("source_size", F.lit(1))
    start = (
        F.pmod(
            F.xxhash64(F.lit(config.seed), "stream"), F.ceil(epoch_size / block_size)
        )
        * block_size
    )
    end = start + F.least(F.coalesce("won", F.lit(0)) * block_size, "most")
    totals = allocations.groupBy("stream").agg(F.sum("blocks").alias("won"))
    streams = sources.join(totals, "stream", "left").select(
        "stream",
        "source_size",
        "target",
        epoch_size.alias("cycle"),
        start.alias("opens"),
        end.alias("closes"),
    )
    return MixPlan(
        config,
        _assign_stream_offsets(sizes, materialize(streams), config.seed),
        allocations,
    )


def sample_documents(
    docs: DataFrame, plan: MixPlan, size: Column | None = None
) -> DataFrame:
    """Return each row of ``docs``, whole and unchanged, as many times as the plan selects it.

    ``docs`` and ``size`` must match those passed to ``measure_documents``. A partially selected
    document is included if its midpoint is selected. Documents are ordered by shuffle key
    (``lot``), so two key thresholds per source determine the whole sample, and no text is shuffled
    unless there are too many sources to broadcast.
    """
    bound_cols = ("opens", "closes")
    by_shuffle_key = plan.placed.where("size > 0").groupBy(
        "stream", "lot", "cycle", *bound_cols
    )
    midpoints = by_shuffle_key.agg(F.expr("min(offset) + sum(size) DIV 2 AS middle"))
    threshold_exprs = (
        f"max(IF(middle < {bound} % cycle, lot, NULL)) AS {bound}"
        for bound in bound_cols
    )
    thresholds = F.expr(
        f"struct(max(closes DIV cycle) AS epochs, {', '.join(threshold_exprs)})"
    )

    stream_col, thresholds_col, copy_col = (
        unused_column_name(docs, name) for name in ("stream", "cuts", "copy")
    )
    by_source = materialize(
        midpoints.groupBy("stream").agg(thresholds).toDF(stream_col, thresholds_col)
    )
    shuffle_key = _shuffle_key(document_key(), plan.recipe.seed)
    skipped, added = (
        F.when(shuffle_key <= F.col(thresholds_col)[bound], 1).otherwise(0)
        for bound in bound_cols
    )
    n_copies = (F.col(thresholds_col)["epochs"] + added - skipped).cast("int")
    has_tokens = (
        F.col("text").rlike(WORD_PATTERN) if size is None else size.cast("long") > 0
    )
    rows = lookup(
        docs.where(has_tokens).withColumn(stream_col, _source_join_key()),
        by_source,
        stream_col,
        "inner",
    )
    repeated = rows.withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), n_copies)))
    return repeated.drop(stream_col, thresholds_col, copy_col)


def _shuffle_key(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("stream")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each stream's source_size, token cap (``most``) and target by water-filling.

    Sources reach their caps in order of size per unit weight. Treating any prefix of that order as
    capped and splitting the remaining tokens by weight never overestimates the tokens per unit
    weight, so the maximum over all prefixes is the correct value.
    """
    totals = sizes.groupBy(_source_join_key()).agg(F.sum("size").alias("source_size"))
    weights = weights.where("weight > 0 AND weight < double('inf')").groupBy(
        _source_join_key()
    )
    weights = weights.agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    sources = totals.join(weights, "stream", "left").fillna({"weight": 0.0})
    sources = materialize(
        sources.withColumn("most", F.col("source_size") * config.max_epochs)
    )
    total_tokens, total_weight = (
        n or 0 for n in sources.groupBy().sum("source_size", "weight").first()
    )

    weighted = sources.where("weight > 0").withColumn("dry_at", F.expr("most / weight"))
    running_sums = {"most_so_far": F.col("most"), "weight_so_far": F.col("weight")}
    cumulative = with_running_totals(weighted, [], ["dry_at", "stream"], running_sums)
    remaining_tokens = config.share * total_tokens - F.expr("most_so_far - most")
    remaining_weight = F.greatest(
        total_weight - F.expr("weight_so_far - weight"), "weight"
    )
    tokens_per_weight = (
        cumulative.agg(F.max(remaining_tokens / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", F.least(F.col("weight") * tokens_per_weight, "most")
    )


def _assign_stream_offsets(
    sizes: DataFrame, streams: DataFrame, seed: int
) -> DataFrame:
    """Add each row's shuffle key (``lot``), token ``offset`` in that order and stream metadata."""
    shuffle_key = _shuffle_key(F.col("key"), seed).alias("lot")
    # "origin" is only a salt that spreads heavily duplicated rows across tasks.
    rows = sizes.select(
        _source_join_key(),
        "key",
        "size",
        shuffle_key,
        F.spark_partition_id().alias("origin"),
    )
    order_by = ["lot", "key", "size", "origin"]
    rows = with_running_totals(rows, ["stream"], order_by, {"reach": F.col("size")})
    rows = rows.selectExpr("stream", "key", "size", "lot", "reach - size AS offset")
    return lookup(rows, streams, "stream")


def _apportion_blocks(streams: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate blocks shard by shard to the highest quotients, votes / (2 * turn + 1).

    Returns each stream's ``blocks`` per ``shard`` and its cumulative allocation (``won``). A stream
    has one quotient per available block, so its allocation never exceeds its capacity.

    Rounding each stream's share of a slightly smaller total (``house``) gives a lower bound on its
    allocation, and a larger total gives an upper bound. Only the few quotients between the bounds
    need to be ranked.
    """
    n_streams, total_votes = (
        n or 0 for n in streams.agg(F.count("*"), F.sum("votes")).first()
    )
    shard_ends = [
        -(-(shard + 1) * round(total_votes) // config.shards)
        for shard in range(config.shards)
    ]
    bounds = streams.select(
        "*", F.posexplode(F.lit(shard_ends)).alias("shard", "house")
    )

    def rounded_share(margin: float) -> Column:
        share = F.col("votes") * ((F.col("house") + margin) / (total_votes or 1))
        return F.floor(F.least(F.greatest(share + 0.5, F.lit(0)), "capacity"))

    # Streams at capacity gain nothing from a larger total, so the margin may have to grow.
    margin, has_shortfall = float(n_streams), True
    while has_shortfall:
        bounds = bounds.withColumns(
            {"won": rounded_share(-n_streams), "most": rounded_share(margin)}
        )
        bound_sums = {
            shard: sums
            for shard, *sums in bounds.groupBy("shard").sum("won", "most").collect()
        }
        margin, has_shortfall = 2 * margin, any(
            upper < shard_ends[s] for s, (_, upper) in bound_sums.items()
        )

    candidates = bounds.where("most > won").withColumn(
        "turn", F.expr("explode(sequence(won, most - 1))")
    )
    tiebreaker = F.xxhash64(F.lit(config.seed), "stream", "turn")
    candidates = candidates.withColumns(
        {"lowness": F.expr("-votes / (2 * turn + 1)"), "lot": tiebreaker}
    )
    ranked = with_running_totals(
        candidates, ["shard"], ["lowness", "lot", "stream"], {"rank": F.lit(1)}
    )
    remaining_slots = F.lit(
        [end - bound_sums.get(shard, [0])[0] for shard, end in enumerate(shard_ends)]
    )
    selected = ranked.where(
        F.col("rank") <= F.get(remaining_slots, "shard")
    ).withColumn("won", F.lit(1))

    allocations = bounds.unionByName(selected.select(bounds.columns))
    totals = allocations.groupBy("stream", "shard").agg(F.sum("won").alias("won"))
    previous_total = F.lag("won", default=0).over(
        Window.partitionBy("stream").orderBy("shard")
    )
    return materialize(
        totals.withColumn("blocks", F.col("won") - previous_total).where("blocks > 0")
    )
