"""Mix documents of several sources to target numbers of words by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.statistics import WORD
from tallyhouse.llm.storage import saved

#: Starting points tried when rates are rounded; the one nearest the target is taken.
STARTS = 32
#: Documents that one task numbers at a time, about.
BLOCK_ROWS = 1_000_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   max_copies: int = 3) -> DataFrame:
    """Target size per source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size`` per document. Sources in code point
    order, null last, get the weights in turn and share the size of all
    documents. No target exceeds ``max_copies`` times its source; what is above
    goes to the others by weight. The windows run over one row per source.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = total.withColumns({
        "weight": F.get(F.array(*[F.lit(float(w)) for w in weights]), turn),
        "most": F.col("source_size") * float(max_copies)})
    # Sources fill up in the order of most / weight; a level is the target per weight.
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_first())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything)
                                     - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                           / F.sum("weight").over(after))
    # Filling one more source raises the level while it overflows and lowers it after that.
    rows = rows.withColumn("level", F.max("level").over(everything))
    return rows.select("source", "source_size", F.least(
        "most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def balance_rates(targets: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rate per source that meets its target with the least change: adds ``rate``.

    Of all document rates that give every source its target, those nearest to
    one copy each (by entropy, each word counting alike) are an exponential tilt
    ``exp(dual)`` with one dual value per source. Newton's method finds the
    convex dual's optimum for all sources at once; each step is a Spark job over
    one row per source, whose state is checkpointed.
    """
    state = targets.withColumn("dual", F.lit(0.0)).checkpoint()
    open_ = (F.col("source_size") > 0) & (F.col("target") > 0)
    reached = F.col("source_size") * F.exp("dual")
    gap = F.max(F.when(open_, F.abs(reached / F.col("target") - 1)))
    while (state.agg(gap).first()[0] or 0.0) > tolerance:
        # Gradient over curvature; both are sums over the source's words.
        state = state.withColumn("dual", F.when(
            open_, F.col("dual") + (F.col("target") - reached) / reached).otherwise(0.0)).checkpoint()
    return state.withColumn("rate", F.when(open_, F.exp("dual")).otherwise(0.0)).drop("dual")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``key, source, size`` (words; null texts have
    0), ``source_size, target, copies`` and ``taken`` (size times copies). Copies
    are whole and at most ``max_copies``; the same rows give the same result
    however they are dealt out. A source's taken words differ from its target by
    less than its largest document, usually by far less.

    Rates are rounded along each source's documents in order of size: the running
    sum of the rate passes a whole number wherever a copy is due, so the errors of
    documents of like size cancel. Documents are numbered in blocks of one source
    and like size, so that a source of any share of the corpus is split.
    """
    rows = saved(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                             F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0))
                             .cast("long").alias("size")), "mix-sizes")
    rates = saved(balance_rates(source_targets(rows, weights, max_copies)), "mix-rates")
    parts = 1 + rows.count() // BLOCK_ROWS
    rows = rows.withColumns({
        "band": F.floor(8 * F.log2(F.col("size") + 1)),
        "part": F.pmod(F.xxhash64("key"), F.lit(parts))})
    block = ["source", "band", "part"]
    before = Window.partitionBy("source").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = rows.withColumn("place", F.row_number().over(Window.partitionBy(*block).orderBy("size", "key")))
    same = lambda a, b, names: [a[name].eqNullSafe(b[name]) for name in names]
    numbered = numbered.join(blocks, same(numbered, blocks, block)).select(
        "key", numbered["source"], "size", (F.col("place") + F.col("before")).alias("place"))
    placed = numbered.join(rates, same(numbered, rates, ["source"])).drop(rates["source"])

    def copies(start: Column) -> Column:
        at = lambda place: F.floor(place * F.col("rate") + start)
        return F.least(at(F.col("place")) - at(F.col("place") - 1), F.lit(max_copies)).cast("long")

    starts = [(k + 0.5) / STARTS for k in range(STARTS)]
    sums = placed.groupBy("source").agg(F.first("target").alias("target"), *[
        F.sum(F.col("size") * copies(F.lit(x))).alias(f"s{k}") for k, x in enumerate(starts)])
    best = sums.select(F.col("source").alias("for"), F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"s{k}") - F.col("target")), F.lit(x).alias("start"))
        for k, x in enumerate(starts)]))["start"].alias("start"))
    return (placed.join(best, placed["source"].eqNullSafe(best["for"]))
            .withColumn("copies", copies(F.col("start")))
            .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                    "copies", (F.col("size") * F.col("copies")).alias("taken")))
