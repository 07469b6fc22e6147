"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks of words.

1. Split the budget across sources by weight. Cap each at ``max_epochs`` times its size and redistribute the excess.
2. Build the mix as a sequence of fixed-size blocks, assigning each block to the source with the highest quotient
   ``target / (2 * blocks so far + 1)``. Splitting that sequence into shards gives each shard integer quotas in close
   proportion to the targets, and rounding errors do not accumulate across shards.
3. Arrange each source's documents in seeded random order on a ring split into blocks. Fill its quotas with consecutive
   blocks from a seeded starting block, so no word repeats before all are used and few documents are split.

All steps are DataFrame operations on sizes, not texts, and none needs all rows of a source in a single partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.llm.documents import (
    WORD,
    document_key,
    null_to_empty,
    unique_column_name,
    with_decision,
)
from shelftalk.llm.ordering import with_offset, with_rank
from shelftalk.operators.skew import LookupTable
from shelftalk.operators.totals import compute_totals
from shelftalk.sources.scratch import store

_QUOTIENTS_PER_ROW = 2**14


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, using each word at most ``max_epochs`` times."""

    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 128
    blocks_per_shard: int = 2**16
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "The budget must not be negative, and the epochs and sizes must be at least 1."
            )


class CorpusMix:
    """A mix of ``docs`` sampled by ``source`` according to ``weights``, a table of ``source`` and ``weight``.

    Null is treated as a regular source. Sources without a positive weight are excluded, and multiple weights for a
    source are summed. Null text has zero words. Duplicate rows count separately, and the result is deterministic.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, rules: MixConfig = MixConfig()
    ):
        self._docs, self._rules = docs, rules
        n_words = F.regexp_count(null_to_empty("text"), F.lit(WORD)).cast("bigint")
        doc_sizes = store(
            docs.select(
                document_key().alias("identity"),
                _null_safe_source_key(),
                n_words.alias("size"),
            )
        )
        order_by = ["origin", F.xxhash64(F.lit(rules.seed), "identity"), "identity"]
        doc_offsets = with_offset(doc_sizes, order_by, "size", "offset")
        self._laid_out = store(
            doc_offsets.withColumn("row", F.monotonically_increasing_id())
        )
        self._sources = LookupTable(
            _with_targets(_sources(self._laid_out, weights), rules),
            ["origin"],
            uses="n_docs",
        )
        self._blocks = _apportion(self._sources.table, rules)

    def quotas(self) -> DataFrame:
        """Return the block count, ``n_blocks``, per ``shard`` and ``source``."""
        return self._blocks.groupBy("shard", "origin.source").agg(
            F.count("*").alias("n_blocks")
        )

    def spans(self) -> DataFrame:
        """Return the spans in each ``shard``: ``n_words`` words of ``doc_id`` from the zero-based ``first_word``."""
        by_span = self._pieces().groupBy(
            "row", "doc_id", "origin.source", "lap", "shard"
        )
        return by_span.agg(
            F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words")
        ).drop("row", "lap")

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        sampled_words = (
            self._pieces().groupBy("row").agg(F.sum("n_words").alias("taken"))
        )
        docs = (
            self._sources.join(self._laid_out)
            .join(sampled_words, "row", "left")
            .fillna({"taken": 0})
        )
        return docs.select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
            "identity",
        )

    def documents(self) -> DataFrame:
        """Return each whole input row as often as it is sampled. Partial documents (up to two per source) are rounded."""
        n_copies = F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
        copies = (
            self.usage()
            .groupBy("identity")
            .agg(F.count("*").alias("n_rows"), n_copies.alias("decision"))
        )
        copies_col = unique_column_name(self._docs, "_copies")
        sampled = with_decision(self._docs, copies.filter("decision > 0"), copies_col)
        return sampled.withColumn(
            copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
        ).drop(copies_col)

    def _pieces(self) -> DataFrame:
        """Return the overlap of each document with each selected block."""
        rules = self._rules
        width = self._rules.block_words
        source_size = F.col("source_size")
        start = F.col("start")
        block = F.col("block")
        first_block = F.pmod(
            F.xxhash64(F.lit(rules.seed), "origin"), F.ceil(source_size / width)
        )
        # Offsets are relative to the source's starting block. Earlier words wrap around to the next pass over the ring.
        doc_ranges = (
            self._sources.join(self._laid_out.filter("size > 0"))
            .withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(rules.max_epochs))))
            .withColumn(
                "start",
                F.expr("offset - source_offset + lap * source_size")
                - first_block * width,
            )
            .withColumn("low", F.greatest(start, F.lit(0)))
            .withColumn(
                "high", F.least(start + F.col("size"), rules.max_epochs * source_size)
            )
            .filter("low < high")
        )
        overlaps = doc_ranges.withColumn(
            "block",
            F.explode(F.expr(f"sequence(low div {width}, (high - 1) div {width})")),
        )
        low = F.greatest("low", block * width)
        high = F.least("high", (block + 1) * width)
        span_cols = (low - start).alias("first_word"), (high - low).alias("n_words")
        selected = overlaps.join(self._blocks, ["origin", "block"])
        return selected.select(
            "row", "identity.doc_id", "origin", "lap", "shard", *span_cols
        )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources of ``docs``, in code-point order with nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "rank"
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sources(doc_offsets: DataFrame, weights: DataFrame) -> DataFrame:
    aggs = (
        F.sum("size").alias("source_size"),
        F.min("offset").alias("source_offset"),
        F.count("*").alias("n_docs"),
    )
    positive = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    return store(
        doc_offsets.groupBy("origin")
        .agg(*aggs)
        .join(positive, "origin", "left")
        .fillna({"weight": 0.0})
    )


def _with_targets(sources: DataFrame, rules: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no further source reaches its cap."""
    weight = F.col("weight")
    limit = rules.max_epochs * F.col("source_size")
    level = 0.0
    while True:
        is_capped = weight * level >= limit
        remaining_words = rules.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        new_level = compute_totals(
            sources,
            level=F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight))),
        ).level
        if new_level is None or new_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, limit.cast("double"))
            )
        level = new_level


def _apportion(sources: DataFrame, rules: MixConfig) -> DataFrame:
    """Return one row per allocated block: its ``shard``, ``origin`` and ``block`` index within that source."""
    active = sources.filter("target > 0")
    totals = compute_totals(
        active, words=F.coalesce(F.sum("target"), F.lit(0.0)), n_sources=F.count("*")
    )
    n_blocks = round(totals.words / rules.block_words)
    # Each source loses at most half a block to rounding, which bounds the allocation of any other source.
    max_blocks = (
        F.ceil(
            F.try_divide("target", F.lit(totals.words))
            * (n_blocks + totals.n_sources / 2)
        )
        + 1
    )
    available_blocks = F.ceil(
        rules.max_epochs * F.col("source_size") / rules.block_words
    )
    block_ranges = (
        active.select(
            "origin",
            "target",
            (F.least(max_blocks, available_blocks) - 1).alias("last"),
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), "last", F.lit(_QUOTIENTS_PER_ROW)))
        )
        .repartition(sources.sparkSession.sparkContext.defaultParallelism)
    )
    block = F.explode(
        F.sequence("first", F.least("last", F.col("first") + _QUOTIENTS_PER_ROW - 1))
    )
    candidates = block_ranges.select("origin", "target", block.alias("block"))
    quotients = candidates.select(
        "origin", "block", F.expr("target / (2 * block + 1)").alias("quotient")
    )
    allocated = with_rank(quotients, [F.desc("quotient"), "origin"], "seat").filter(
        F.col("seat") < n_blocks
    )
    return allocated.select(
        F.expr(f"seat div {rules.blocks_per_shard}").alias("shard"), "origin", "block"
    )
