"""Mixing sources to target weights, by Pareto order sampling. Uses built-in functions only.

Every document of a source first gets the whole copies that the source's target makes certain. The
rest of the target is a sample of fixed size, in words, that is drawn with unequal probabilities.
Documents are ranked by random odds divided by their odds of inclusion (Rosén, 1997), and taken in
that order until the sample is full.

No source is ever sorted as a whole. Its ranks are summed into a histogram, and only the bucket in
which the sample fills up is looked at closely. That gives one cut-off rank per source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tagweave.llm.expressions import word_count
from tagweave.llm.rows import row_struct
from tagweave.operators.joins import lookup_join
from tagweave.sources.scratch import Saved, checkpoint, store

# A source as join keys that are never null.
_SOURCE_KEY = ("unnamed", "source")


@dataclass(frozen=True)
class MixtureSettings:
    """What a mix should hold.

    ``weights`` maps sources to weights, and leaves out the sources that it does not name. A
    sequence is instead dealt out again and again to the sources in code point order, null last.
    The sources share ``total`` times the words of the corpus by weight. A target stops at
    ``max_copies`` times its source's size, and the excess is shared among the others.

    ``priority`` is SQL over a document's ``size`` and ``text``. Within a source, the chance of the
    copy that is not certain is proportional to it; null or less than 0 counts as 0, which is taken
    last. The default slightly prefers full documents to fragments.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_copies: int = 3
    priority: str = "ln(2 + size)"
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.total < 0 or self.max_copies < 1:
            raise ValueError(
                "weights and total must be at least 0, and max_copies at least 1"
            )


def plan_mixture(docs: DataFrame, mixture: MixtureSettings) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, copies, inclusion)`` for every row of ``docs``.

    Sizes count the words between white space, and ``taken`` is ``size * copies``. ``inclusion`` is
    the intended chance of the copy that is not certain. Null is a source of its own. A source's
    taken words miss its target by at most half of one document. Repeated rows tie in rank, so they
    are taken together and count as one document in that bound. Equal seeds give equal results.
    """
    measured = store(_with_sampling_inputs(docs, mixture, "doc_id")).rows
    return _with_copy_counts(measured, _compute_cutoffs(measured, mixture)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        "inclusion",
    )


def mix_documents(docs: DataFrame, mixture: MixtureSettings) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as ``plan_mixture`` takes them."""
    measured = store(_with_sampling_inputs(docs, mixture))
    cutoffs = _compute_cutoffs(measured.rows, mixture)
    measured.release()
    rows = _with_copy_counts(
        _with_sampling_inputs(docs, mixture, row_struct()), cutoffs
    )
    return rows.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def _with_sampling_inputs(
    docs: DataFrame, mixture: MixtureSettings, *kept: Column | str
) -> DataFrame:
    """Each row's source, size, priority and a ``draw`` that is uniform between 0 and 1."""
    bits = shiftrightunsigned(xxhash64(lit(mixture.seed), "doc_id", "text"), 12)
    rows = docs.select(
        *kept,
        "text",
        col("source").isNull().alias("unnamed"),
        coalesce(col("source").cast("string"), lit("")).alias("source"),
        word_count("text").alias("size"),
        ((bits + 0.5) / 2.0**52).alias("draw"),
    )
    priority = greatest(expr(mixture.priority).cast("double"), lit(0.0))
    return rows.withColumn("priority", priority).drop("text")


def _compute_source_targets(measured: DataFrame, mixture: MixtureSettings) -> DataFrame:
    """One row per source: its target, its certain copies and the ``wanted`` words beyond those."""
    sources = measured.groupBy(*_SOURCE_KEY).agg(
        F.sum("size").alias("source_size"),
        F.sum((col("size") * col("priority")).cast("decimal(28, 9)")).alias("mass"),
        ceil(sqrt(count("*"))).alias("buckets"),
    )
    weight = col("weight")
    size = col("source_size")
    room = when(weight > 0, size * mixture.max_copies).otherwise(0)
    # Sources fill up in this order. If those before one are full, it and the rest share what is
    # left; the true number of words per unit of weight is the largest that any such split gives.
    filling = Window.orderBy(try_divide(room, weight), *_SOURCE_KEY)
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left = F.sum(size).over(everything) * mixture.total - (
        F.sum(room).over(filling) - room
    )
    sharing = F.sum(weight).over(everything) - F.sum(weight).over(filling) + weight
    levels = sources.withColumn("weight", _source_weight(mixture.weights))
    levels = levels.withColumn("level", when(weight > 0, try_divide(left, sharing)))
    level = coalesce(F.max("level").over(everything), lit(0.0))
    certain = coalesce(floor(try_divide("target", size)), lit(0)).cast("int")
    return (
        levels.withColumn("target", least(room.cast("double"), level * weight))
        .withColumn("certain", certain)
        .withColumn("wanted", col("target") - col("certain") * size)
        .drop("weight", "level")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        named = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        table = map_from_arrays(lit(list(named)), lit(list(named.values())))
        listed = coalesce(table.cast("map<string, double>")[col("source")], lit(0.0))
        return when(col("unnamed"), float(weights.get(None, 0))).otherwise(listed)
    turn = (row_number().over(Window.orderBy(*_SOURCE_KEY)) - 1) % len(weights)
    return lit([float(weight) for weight in weights])[turn]


def _with_pareto_ranks(measured: DataFrame, sources: Saved) -> DataFrame:
    """Add the source's columns, the chance of ``inclusion``, the ``rank`` and its ``bucket``.

    The rank is Pareto's ratio of odds ``q`` in the form ``q / (q + 1 / o)``, where ``o`` is the
    odds of the source's average word. That keeps the order, and spreads ranks evenly from 0 to 1.
    Documents that are sure to be taken rank below 0, and those without a chance above 1.
    """
    draw = col("draw")
    inclusion = col("inclusion")
    chance = try_divide(col("wanted") * col("priority"), col("mass").cast("double"))
    average_odds = try_divide("wanted", col("source_size") - col("wanted"))
    ratio = (draw / (1 - draw)) / (inclusion / (1 - inclusion)) * average_odds
    rank = when(inclusion >= 1, draw - 1).when(inclusion <= 0, draw + 1)
    return (
        lookup_join(measured, sources, _SOURCE_KEY)
        .withColumn("inclusion", least(coalesce(chance, lit(0.0)), lit(1.0)))
        .withColumn("rank", rank.otherwise(ratio / (ratio + 1)))
        .withColumn("bucket", floor(col("rank") * col("buckets")))
    )


def _compute_cutoffs(measured: DataFrame, mixture: MixtureSettings) -> Saved:
    """The targets, with each sample's ``last_bucket`` and its ``last_rank`` there."""
    targets = checkpoint(_compute_source_targets(measured, mixture))
    ranked = _with_pareto_ranks(measured, targets).where("wanted > 0")
    words = col("words")
    wanted = col("wanted")
    missing = col("missing")

    histogram = ranked.groupBy(*_SOURCE_KEY, "wanted", "bucket").agg(
        F.sum("size").alias("words")
    )
    before = (
        F.sum(words).over(Window.partitionBy(*_SOURCE_KEY).orderBy("bucket")) - words
    )
    filling = histogram.withColumn("missing", wanted - before)
    last = checkpoint(
        filling.where((missing > 0) & (missing <= words)).select(
            *_SOURCE_KEY, "bucket", "missing"
        )
    )

    close = lookup_join(ranked, last, [*_SOURCE_KEY, "bucket"])
    ties = close.groupBy(*_SOURCE_KEY, "bucket", "missing", "rank").agg(
        F.sum("size").alias("words")
    )
    middle = (
        F.sum(words).over(Window.partitionBy(*_SOURCE_KEY).orderBy("rank")) - words / 2
    )
    cuts = (
        ties.withColumn("fits", middle <= missing)
        .groupBy(*_SOURCE_KEY, col("bucket").alias("last_bucket"))
        .agg(F.max(when(col("fits"), col("rank"))).alias("last_rank"))
    )
    return checkpoint(
        targets.rows.join(targets.bounding(cuts).lookup, list(_SOURCE_KEY), "left")
    )


def _with_copy_counts(measured: DataFrame, cutoffs: Saved) -> DataFrame:
    drawn = (col("bucket") < col("last_bucket")) | (col("rank") <= col("last_rank"))
    copies = col("certain") + when(drawn, 1).otherwise(0)
    return _with_pareto_ranks(measured, cutoffs).withColumn("copies", copies)
