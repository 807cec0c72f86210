"""Mix sources to target weights.

Sizes are word counts. Every source gets a target share of all words by its
weight; a target stops at ``max_repeats`` times the source's own size and the
excess is shared again among the others. A target of 2.3 times the size takes
every document twice and a hash-chosen 0.3 of them once more.

The chosen part is all documents whose hash lies under a threshold. It is
found without sorting: sizes are summed by source and hash bucket, the bucket
where the budget runs out is split into finer buckets, and so on until it holds
a single document. Equal inputs always give equal choices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from objlog.llm.common import whole_row, word_count, written

#: Weights dealt to the sources in code-point order, over and over.
WEIGHTS = (5, 2, 1)
#: Hash bits in use, and bits told apart by each round of buckets.
BITS, STEP = 60, 12


def source_key(source: Column) -> Column:
    """A name for each source that null has too."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def in_order(sources: DataFrame) -> DataFrame:
    """``sources`` with their ``place`` from 0 in code-point order, null last, without sorting in one task."""
    order = F.col("source").asc_nulls_last()
    parted = written(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "sources")
    counts = {r["part"]: r["count"] for r in parted.groupBy("part").count().collect()}  # one row a task
    before = [(p, sum(n for q, n in counts.items() if q < p)) for p in counts]
    within = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    offsets = sources.sparkSession.createDataFrame(before, "part int, before long")
    return parted.withColumn("within", within).join(offsets, "part").select(
        *sources.columns, (F.col("within") + F.col("before")).alias("place"))


def targets(weighted: DataFrame, max_repeats: float) -> DataFrame:
    """``source_size, weight`` with the ``target`` of each: by weight, none above ``max_repeats`` times its size.

    Only sums reach the driver: a source is held at its limit as soon as the
    words shared out per unit of weight exceed what it has.
    """
    limit = max_repeats * F.col("source_size")
    share = 0.0
    held = None
    while True:
        over = F.col("weight") * share > limit
        r = weighted.agg(F.sum("source_size").alias("total"), F.sum(F.when(over, limit)).alias("fixed"),
                         F.sum(F.when(~over, F.col("weight"))).alias("open"), F.count(F.when(over, 1)).alias("held")).first()
        if not r["open"] or r["held"] == held:
            return weighted.withColumn("target", F.when(over, limit).otherwise(F.col("weight") * share).cast("double"))
        held = r["held"]
        share = (r["total"] - (r["fixed"] or 0)) / r["open"]


def thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``key, under``: per source, the hash under which documents hold its budget of words.

    ``budgets`` has ``key, budget``. The document that crosses the budget is in
    when that comes nearer to it.
    """
    # low: where the open bucket begins, all under it is taken; rest: budget left for the open bucket
    state = written(budgets.select("key", F.lit(0).cast("long").alias("low"), F.col("budget").alias("rest"),
                                   (F.col("budget") <= 0).alias("done")), "thresholds")
    for shift in range(BITS - STEP, -1, -STEP):
        open_ = state.where("not done").drop("done")
        if open_.isEmpty():
            break
        inside = (F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("low") + (1 << (shift + STEP)))
        sums = (sized.join(open_, "key").where(inside)
                .groupBy("key", "rest", F.shiftright(F.col("hash") - F.col("low"), shift).alias("bucket"))
                .agg(F.sum("size").alias("words"), F.count("size").alias("n")))
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))  # at most 2**STEP rows each
        crossed = (sums.withColumn("upto", upto).where(F.col("upto") > F.col("rest")).groupBy("key")
                   .agg(F.min(F.struct("bucket", "upto", "words", "n")).alias("at")))
        rest = F.col("rest") - (F.col("at.upto") - F.col("at.words"))
        last = F.lit(shift == 0) | (F.col("at.n") == 1)  # documents that can't be told apart go in or out together
        begin = F.col("low") + F.col("at.bucket") * (1 << shift)
        low = (F.when(F.col("done"), F.col("low"))
               .when(F.col("at").isNull(), F.col("low") + (1 << (shift + STEP)))  # rounding left nothing to cut
               .when(last & (2 * rest > F.col("at.words")), begin + (1 << shift)).otherwise(begin))
        state = written(state.join(crossed, "key", "left").select(
            "key", low.alias("low"), F.coalesce(rest, F.lit(0.0)).alias("rest"),
            (F.col("done") | F.col("at").isNull() | last).alias("done")), "thresholds")
    return state.select("key", F.col("low").alias("under"))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, max_repeats: int = 3) -> DataFrame:
    """Every document with how often the mix takes it.

    Returns ``row`` (the whole input row), ``size`` (words), ``source_size``,
    ``target`` (its source's), ``copies`` and ``taken`` (copies times size).
    Without ``weights``, sources in code-point order, null last, weigh 5, 2, 1,
    repeating; with them, every source needs one. Null or empty texts have size
    0. Rows with the same doc_id and text are chosen together. There may be any
    number of sources.
    """
    spark = docs.sparkSession
    key = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.col("text")), 64 - BITS)
    whole = docs.select(whole_row(docs), F.col("source").alias("source"),
                        word_count(F.col("text")).alias("size"), key.alias("hash"))
    sized = written(whole.select(source_key(F.col("source")).alias("key"), "source", "size", "hash"), "sizes")
    sources = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        cycle = F.array(*[F.lit(float(w)) for w in WEIGHTS])
        weighted = in_order(sources).withColumn("weight", F.get(cycle, (F.col("place") % len(WEIGHTS)).cast("int")))
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "of string, weight double")
        weighted = sources.join(given.select(source_key(F.col("of")).alias("key"), "weight"), "key", "left")
    weighted = written(weighted.select("key", "source_size", "weight"), "weights")
    if not weighted.where("weight is null").isEmpty():
        raise ValueError("a source has no weight")
    plan = targets(weighted, max_repeats).withColumn(
        "full", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    budgets = plan.select("key", (F.col("target") - F.col("full") * F.col("source_size")).alias("budget"))
    plan = written(plan.join(thresholds(sized.drop("source"), budgets), "key").drop("weight"), "plan")
    copies = F.col("full") + (F.col("hash") < F.col("under")).cast("int")
    return (whole.withColumn("key", source_key(F.col("source"))).join(plan, "key")
            .select("row", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).cast("long").alias("taken")))
