"""Mixing sources to target weights by taking documents whole, none, or several times.

A source that must supply 2.4 times its words gives every document twice; the
remaining 0.4 is a Pareto order sample.  A document's chance in it grows with
its size, so long texts are preferred; where that chance reaches one, the
further copy is certain.  The others are ranked by random odds divided by
inclusion odds, and the first ones that fill the rest are taken once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteovisit.llm.common import count_words, row_key, stored, text_or_empty

RANK_BUCKETS = 1024
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The words wanted of each source, from ``source, source_size`` (one row per source).

    Sources in code point order, null last, take the weights in turn and
    share the sum of all sizes.  None goes above ``MOST_REPEATS`` times its
    size; what it can't supply goes to the others by weight.  Sources meet
    that limit in the order of size over weight, so one pass over the sorted
    sources finds the share per unit of weight at which all limits hold.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    limit, weight = F.col("limit"), F.col("weight")
    by_limit = Window.orderBy(limit / weight, F.col("source").isNull(), "source")
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))))
        .withColumn("limit", F.lit(float(MOST_REPEATS)) * F.col("source_size"))
        .withColumn("left_words", F.sum("source_size").over(everything) - F.sum("limit").over(by_limit) + limit)
        .withColumn("left_weight", F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + weight)
        .withColumn("share", F.col("left_words") / F.col("left_weight"))
        .withColumn("full", limit <= weight * F.col("share"))
        # the first source below its limit, in the order of the totals above
        .withColumn("open_share", F.min(F.when(~F.col("full"), F.struct(
            limit / weight, F.col("source").isNull(), "source", "share"))).over(everything)["share"])
        .select("source", "source_size",
                F.when(F.col("full"), limit).otherwise(weight * F.col("open_share")).alias("target"))
    )


def inclusion_chances(sizes: DataFrame) -> DataFrame:
    """The chance of a further copy by document size, from ``stratum, size, documents, extra_words``; its mean is ``usual``.

    Chances are size times a rate, one at most, and make the expected words
    equal ``extra_words``.  Sizes reach one from the largest down, so one
    pass over the sorted sizes of a source finds its rate.
    """
    source = Window.partitionBy("stratum")
    larger_first = source.orderBy(F.desc("size"))
    words, weight = F.col("documents") * F.col("size"), F.col("documents") * F.col("size").cast("double") * F.col("size")
    return (
        sizes.where("size > 0").withColumn("words", words).withColumn("weight", weight)
        .withColumn("left_words", F.col("extra_words") - F.sum("words").over(larger_first) + F.col("words"))
        .withColumn("left_weight", F.sum("weight").over(source.orderBy("size")))
        .withColumn("rate", F.col("left_words") / F.col("left_weight"))
        .withColumn("certain_size", F.col("rate") * F.col("size") >= 1)
        .withColumn("open_rate", F.max(F.when(~F.col("certain_size"), F.struct("size", "rate"))).over(source)["rate"])
        .withColumn("chance", F.when(F.col("certain_size"), 1.0).otherwise(F.greatest(F.col("open_rate") * F.col("size"), F.lit(0.0))))
        .withColumn("usual", F.sum(F.col("documents") * F.col("chance")).over(source) / F.sum("documents").over(source))
        .select("stratum", "size", "chance", "usual")
    )


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """How often the mix takes each document (``copies``), with sizes in words and the ``chance`` of its last copy.

    The random number of a document follows from its id, text and the seed,
    so reruns agree.  Taken words miss a source's target by half a document
    at most.  A null text has no words; rows without words get no further
    copy.  Repeated rows count as separate ones.
    """
    documents = documents.select("doc_id", "source", text_or_empty().alias("text"))
    uniform = (F.xxhash64(*row_key(), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    # The stratum stands for the source in keys, as it is never null.
    stratum = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum")
    sized = stored(documents.select("doc_id", *row_key(), "source", stratum, count_words(F.col("text")).alias("size"), uniform.alias("random")))
    sizes = sized.groupBy("stratum", "source", "size").agg(F.count("*").alias("documents"))
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stored(
        source_targets(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")), weights)
        .select(stratum, "source_size", "target", F.floor(repeats).alias("certain"),
                ((repeats - F.floor(repeats)) * F.col("source_size")).alias("extra_words")))
    chances = inclusion_chances(sizes.drop("source").join(plan, "stratum").select("stratum", "size", "documents", "extra_words"))
    odds = lambda p: p / (1 - p)
    pareto = odds(F.col("random")) / odds(F.when((F.col("chance") > 0) & (F.col("chance") < 1), F.col("chance")))
    # Buckets follow the ranking: certain copies lie below all others, documents without a chance above.
    # The usual odds spread the others over all buckets.
    level = F.col("pareto") * odds(F.when(F.col("usual") < 1, F.col("usual")))
    ranked = stored(
        sized.join(chances, ["stratum", "size"], "left").fillna(0.0, ["chance"]).withColumn("pareto", pareto)
        .withColumn("bucket", F.when(F.col("chance") >= 1, -1).when(F.col("chance") <= 0, RANK_BUCKETS).otherwise(
            F.least(F.floor(level / (1 + level) * RANK_BUCKETS), F.lit(RANK_BUCKETS - 1))).cast("int")), replaces=[sized])
    by_bucket = Window.partitionBy("stratum").orderBy("bucket")
    before = ranked.groupBy("stratum", "bucket").agg(F.sum("size").alias("bucket_size")).select(
        "stratum", "bucket", (F.sum("bucket_size").over(by_bucket) - F.col("bucket_size")).alias("before"))
    rank = Window.partitionBy("stratum", "bucket").orderBy("pareto", "doc_id", "size")
    middle = F.col("before") + F.sum("size").over(rank.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    open_ranks = F.col("bucket").between(0, RANK_BUCKETS - 1)
    fitting = (
        ranked.where(open_ranks).join(before, ["stratum", "bucket"]).join(plan.select("stratum", "extra_words"), "stratum")
        .withColumn("extra", (middle < F.col("extra_words")).cast("int")).drop("before", "extra_words"))
    settled = ranked.where(~open_ranks).withColumn("extra", (F.col("bucket") < 0).cast("int"))
    return (
        fitting.unionByName(settled).join(plan, "stratum")
        .withColumn("copies", (F.col("certain") + F.col("extra")).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
                "chance", "id_key", "text_key")
    )
