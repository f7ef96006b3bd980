"""Mix sources to target weights, using fixed-size blocks apportioned by Sainte-Laguë.

Each source's documents are concatenated in a seeded order, repeated once per epoch, and split into
fixed-size blocks. Every shard is allocated a whole number of blocks per source by highest quotients
and takes them from that source's sequence. Each shard, and every prefix of shards, therefore
matches the weights as closely as whole blocks allow. No word is repeated until its source is
exhausted. All sizes are word counts.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.apportionment import allocate_capped_budget, allocate_sainte_lague
from gustline.llm.corpus import WORD_PATTERN, doc_id, repeat_rows, text_or_empty
from gustline.operators.joins import null_safe_join
from gustline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Sources are collected to the driver and broadcast, so exceeding this limit raises an error.
MOST_SOURCES = 100_000
_MAX_BLOCK_SIZE = 1024
_MIN_BLOCKS_PER_TARGET = 500
# Bin size, in words of a source's sequence, for the range join between documents and quotas.
_STRETCH = 4096


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a data mix.

    Attributes:
        weights: A mapping from source to weight, where omitted sources get 0, or a sequence that is
            cycled over the sources in code point order, with null last.
        volume: The size of the mix as a multiple of the corpus size.
        most_epochs: The maximum number of epochs per source. Any excess is redistributed to the
            other sources by weight.
        block_size: Words per block. The default is at most 1024, and small enough to keep each
            source's rounding error within 0.2%.
        shard_size: The approximate number of words per shard.
        seed: The random seed for assigning documents to blocks.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    most_epochs: int = 1
    block_size: int | None = None
    shard_size: int = 2**24
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume) < 0:
            raise ValueError(
                "Weights are needed, and neither they nor the volume can be negative"
            )
        sizes = (self.most_epochs, self.block_size, self.shard_size)
        if any(size is not None and size < 1 for size in sizes):
            raise ValueError(
                "most_epochs, block_size and shard_size must be at least 1"
            )

    def weights_of(self, sources: Sequence[str | None]) -> list[float]:
        """Return the weight of each source, given all sources in sorted order."""
        if isinstance(self.weights, Mapping):
            return [self.weights.get(source, 0) for source in sources]
        return list(islice(cycle(self.weights), len(sources)))


@dataclass(frozen=True)
class MixPlan:
    """The result of ``plan_mix``.

    Attributes:
        block_size: Words per block.
        quotas: Each ``shard`` takes ``blocks`` blocks of a ``source``, starting at ``first_block``.
        spans: Each ``shard`` holds ``length`` words from ``start`` of ``doc_id``, in an ``epoch``.
        documents: For each input row: ``doc_id``, ``source``, ``size``, its source's
            ``source_size`` and ``target``, and the words ``taken`` from it, including repeats.
    """

    block_size: int
    quotas: DataFrame
    spans: DataFrame
    documents: DataFrame


def plan_mix(docs: DataFrame, recipe: MixRecipe) -> MixPlan:
    """Assign word spans of a corpus with a ``source`` column to shards.

    Texts are scanned once, in full, and never shuffled. The result depends only on the rows and the
    recipe, not on row order or partitioning. Null is treated as a regular source. A null or empty
    text has size 0 and is never sampled. Duplicate rows and rows without an ID count as separate
    documents. An empty corpus yields empty DataFrames, and other columns are ignored.
    """
    spark = docs.sparkSession
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    sized_bundles = materialize(
        _bundle_duplicates(docs.select(*_identity_columns(), word_count))
    )

    budget = _Budget.of(sized_bundles, recipe)
    sources = F.broadcast(spark.createDataFrame(budget.sources))
    quotas = spark.range(budget.shards).mapInArrow(
        budget.quotas, "shard bigint, number bigint, first_block bigint, blocks bigint"
    )
    bundles = null_safe_join(sized_bundles, sources, ["source"], "inner")
    spans = _compute_quota_spans(
        _assign_seeded_positions(bundles, recipe.seed), quotas, budget.block_size
    )
    words_taken = spans.groupBy("bundle", "copy").agg(F.sum("length").alias("taken"))
    documents = (
        _explode_bundles(bundles)
        .join(words_taken, ["bundle", "copy"], "left")
        .fillna(0, "taken")
    )
    return MixPlan(
        budget.block_size,
        quotas.join(sources, "number").select(
            "shard", "source", "first_block", "blocks"
        ),
        spans.select(
            "shard", "source", "doc_id", "text_hash", "epoch", "start", "length"
        ),
        documents.select(
            "doc_id", "source", "text_hash", "size", "source_size", "target", "taken"
        ),
    )


def mix_documents(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, with all columns, repeated as often as sampled.

    Documents are not split. The one in which a source's last block ends is included if at least
    half of it is covered. Rows that differ only in other columns share one representative, whose
    copies are written by a single task. Remove exact duplicates first if a row may occur millions
    of times.
    """
    sampled_docs = plan_mix(docs, recipe).documents.filter("taken > 0")
    copy_counts = sampled_docs.groupBy(
        F.struct("doc_id", "source", "text_hash").alias("key")
    ).agg(F.sum(F.expr("(2 * taken + size) div (2 * size)")).alias("copies"))
    return repeat_rows(docs, F.struct(*_identity_columns()), copy_counts)


def _identity_columns() -> list[Column]:
    source = F.col("source").cast("string").alias("source")
    return [doc_id(), source, F.xxhash64(text_or_empty()).alias("text_hash")]


def _bundle_duplicates(df: DataFrame) -> DataFrame:
    """Collapse identical rows per partition into a ``bundle`` with total ``copies`` and ``words``.

    Identical rows are adjacent in the seeded order. Pre-aggregating them limits skew: the task that
    sorts them receives only one row per input partition.
    """
    grouped = df.withColumn("origin", F.spark_partition_id()).groupBy(
        "origin", *df.columns
    )
    bundles = grouped.agg(F.count("*").alias("copies"), F.sum("size").alias("words"))
    return bundles.drop("origin").withColumn("bundle", F.monotonically_increasing_id())


def _explode_bundles(bundles: DataFrame) -> DataFrame:
    """Explode each bundle into one row per ``copy``, numbered from 0."""
    return bundles.withColumn("copy", F.explode(F.expr("sequence(0, copies - 1)")))


@dataclass(frozen=True)
class _Budget:
    """Per-source allocations, computed before any document is sampled."""

    sources: pa.Table
    targets: list[float]
    most_blocks: list[int]
    block_size: int
    blocks: int
    blocks_per_shard: int

    @classmethod
    def of(cls, sized_bundles: DataFrame, recipe: MixRecipe) -> "_Budget":
        totals = sized_bundles.groupBy("source").agg(
            F.sum("words").alias("source_size"), F.count("*").alias("source_bundles")
        )
        sources = totals.limit(MOST_SOURCES + 1).toArrow().sort_by("source")
        if sources.num_rows > MOST_SOURCES:
            raise ValueError(f"A mix can have at most {MOST_SOURCES} sources")

        sizes = sources["source_size"].to_pylist()
        caps = [recipe.most_epochs * size for size in sizes]
        weights = recipe.weights_of(sources["source"].to_pylist())
        targets = allocate_capped_budget(recipe.volume * sum(sizes), weights, caps)
        auto_block_size = int(
            min(filter(None, targets), default=0) / _MIN_BLOCKS_PER_TARGET
        )
        block_size = recipe.block_size or min(max(auto_block_size, 1), _MAX_BLOCK_SIZE)
        max_blocks = [cap // block_size for cap in caps]
        allocation = allocate_sainte_lague(
            round(sum(targets) / block_size), targets, max_blocks
        )

        for name, values, dtype in (
            ("number", range(len(sizes)), pa.int64()),
            ("target", targets, pa.float64()),
            (
                "source_taken",
                [blocks * block_size for blocks in allocation],
                pa.int64(),
            ),
        ):
            sources = sources.append_column(name, pa.array(values, dtype))
        blocks_per_shard = max(recipe.shard_size // block_size, 1)
        return cls(
            sources, targets, max_blocks, block_size, sum(allocation), blocks_per_shard
        )

    @property
    def shards(self) -> int:
        """The number of shards needed to hold all blocks."""
        return -(-self.blocks // self.blocks_per_shard)

    def quotas(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shard's quotas as the increase in each source's cumulative allocation."""

        def allocate_prefix(shard: int) -> list[int]:
            blocks = min(shard * self.blocks_per_shard, self.blocks)
            return allocate_sainte_lague(blocks, self.targets, self.most_blocks)

        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            bounds = enumerate(zip(allocate_prefix(shard), allocate_prefix(shard + 1)))
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "number": source_id,
                        "first_block": start,
                        "blocks": end - start,
                    }
                    for source_id, (start, end) in bounds
                    if end > start
                ]
            )


def _assign_seeded_positions(bundles: DataFrame, seed: int) -> DataFrame:
    """Assign each document a ``position``: its word offset in its source's seeded order.

    The running sum is computed in two stages, within slices of the order and then across slices. A
    source with n bundles has sqrt(n) slices, so no window partition is much larger than sqrt(n).
    """
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 1)
    keyed = bundles.filter("size > 0").withColumn("draw", sort_key)
    sliced = keyed.withColumn(
        "slice", F.floor(F.col("draw") / 2.0**63 * F.sqrt("source_bundles"))
    )
    slice_totals = sliced.groupBy("number", "slice").agg(F.sum("words").alias("words"))

    def sum_preceding_words(partition_cols: list[str], *order_cols: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col("words")

    slice_starts = slice_totals.select(
        "number", "slice", sum_preceding_words(["number"], "slice").alias("slice_start")
    )
    offset_in_slice = sum_preceding_words(
        ["number", "slice"], "draw", "doc_id", "text_hash", "bundle"
    )
    with_offsets = sliced.join(slice_starts, ["number", "slice"]).withColumn(
        "within", offset_in_slice
    )
    position = F.expr("slice_start + within + copy * size")
    return _explode_bundles(with_offsets.repartition("bundle")).withColumn(
        "position", position
    )


def _compute_quota_spans(
    positioned_docs: DataFrame, quotas: DataFrame, block_size: int
) -> DataFrame:
    """Find where documents overlap quota blocks in each epoch, using a binned range join."""

    def explode_bins(df: DataFrame, begin: str, end: str) -> DataFrame:
        bins = F.expr(f"sequence({begin} div {_STRETCH}, ({end} - 1) div {_STRETCH})")
        return df.withColumn("stretch", F.explode(bins))

    epochs = F.expr("sequence(0, (source_taken - position - 1) div source_size)")
    doc_ranges = (
        positioned_docs.filter("position < source_taken")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("begin", F.expr("epoch * source_size + position"))
        .withColumn("end", F.expr("begin + size"))
    )
    quota_ranges = quotas.select(
        "shard",
        "number",
        (F.col("first_block") * block_size).alias("run_begin"),
        ((F.col("first_block") + F.col("blocks")) * block_size).alias("run_end"),
    )
    candidates = explode_bins(doc_ranges, "begin", "end").join(
        explode_bins(quota_ranges, "run_begin", "run_end"), ["number", "stretch"]
    )
    overlaps = candidates.withColumns(
        {"first": F.greatest("begin", "run_begin"), "last": F.least("end", "run_end")}
    )
    # Deduplicate overlaps that span several bins by keeping only the first bin.
    deduplicated = overlaps.filter(f"first < last AND first div {_STRETCH} = stretch")
    return deduplicated.withColumns(
        {"start": F.expr("first - begin"), "length": F.expr("last - first")}
    )
