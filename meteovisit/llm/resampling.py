"""Drawing the documents that look most like a target collection (importance resampling).

Runs of words are hashed into buckets.  A bucket's gain says how much more
common it is in the target than in the corpus, and a document's weight is the
sum over its runs; Gumbel noise turns ranking by weight into sampling.

Most lines of a web corpus occur more than once.  So texts are cut into
lines, the runs of every distinct line are found once, and its counts are
multiplied by the line's occurrences.  Runs that cross a line's end belong to
no line and are added text by text.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteovisit.llm.common import bind, constant_numbers, count_below, even_cuts, row_key, stored, text_or_empty

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOCUMENT = ["id_key", "text_key"]
LINE = ["line_key", "line_check"]
NO_BUCKETS = "cast(array() as array<int>)"
ROWS_IN_GROUP = 1_000_000


def _words(text: Column) -> Column:
    """Words of ASCII letters, digits and all characters beyond ASCII; only A-Z become lower case."""
    return F.array_remove(F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), NO_WORD), "")


def _runs(words: Column, length: int, buckets: int) -> Column:
    """The buckets of all runs of ``length`` words."""
    bucket = lambda run: F.pmod(F.crc32(run.cast("binary")), F.lit(buckets)).cast("int")
    if length == 1:
        return F.transform(words, bucket)
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.when(F.size(words) >= length, F.transform(starts, lambda i: bucket(F.array_join(F.slice(words, i, length), " ")))).otherwise(
        F.expr(NO_BUCKETS))


def _crossing_runs(text: Column, longest: int, buckets: int) -> Column:
    """The buckets of runs that begin in one line and end in a later one."""
    def of_length(lines: Column, length: int) -> Column:
        def behind(line: Column, i: Column) -> Column:
            tail = F.slice(line, F.greatest(F.size(line) - length + 2, F.lit(1)), length - 1)
            head = F.slice(F.flatten(F.slice(lines, i + 2, length - 1)), 1, length - 1)
            return _runs(F.concat(tail, head), length, buckets)
        return F.flatten(F.transform(lines, behind))

    lines = F.filter(F.transform(F.split(text, "\n"), _words), lambda words: F.size(words) > 0)
    return bind(lines, lambda lines: F.concat(*[of_length(lines, n) for n in range(2, longest + 1)]))


def _line_key() -> list[Column]:
    return [F.xxhash64("line").alias("line_key"), F.xxhash64(F.lit(1), "line").alias("line_check")]


def _distinct_lines(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Every distinct line with a word: its key, occurrences, number of words and the buckets of its runs."""
    lines = texts.select(F.explode(F.split(text_or_empty(), "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("uses"))
    runs = F.concat(*[_runs(F.col("words"), n, buckets) for n in range(1, longest + 1)])
    return lines.select(*_line_key(), "uses", _words(F.col("line")).alias("words")).select(
        *LINE, "uses", F.size("words").alias("n_words"), runs.alias("runs"))


def _bucket_totals(lines: DataFrame, texts: DataFrame, longest: int, buckets: int) -> dict[int, int]:
    """Runs per bucket over all texts; at most ``buckets`` numbers reach the driver."""
    found = lines.select(F.explode("runs").alias("bucket"), "uses")
    if longest > 1:
        crossing = texts.select(F.explode(_crossing_runs(text_or_empty(), longest, buckets)).alias("bucket"), F.lit(1).cast("long").alias("uses"))
        found = found.unionByName(crossing)
    return dict(map(tuple, found.groupBy("bucket").agg(F.sum("uses")).collect()))


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """A thousand times the log ratio of each bucket's shares in target and corpus, one added to every count."""
    all_corpus, all_target = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * all_corpus / ((corpus.get(b, 0) + 1) * all_target))) for b in range(buckets)]


def weigh_documents(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """``id_key, text_key, n_words, n_features, weight`` of every distinct row with a word."""
    lines = stored(_distinct_lines(documents, longest, buckets))
    corpus = _bucket_totals(lines, documents, longest, buckets)
    wanted = _bucket_totals(_distinct_lines(target, longest, buckets), target, longest, buckets)
    # one constant array of a fixed length, so no join is needed to look gains up
    gains = constant_numbers(bucket_gains(corpus, wanted, buckets))
    total = lambda runs: F.aggregate(runs, F.lit(0).cast("long"), lambda sum_, bucket: sum_ + F.get(gains, bucket))
    weights = stored(lines.where("n_words > 0").select(
        *LINE, "n_words", F.size("runs").alias("n_features"), total(F.col("runs")).alias("weight")), replaces=[lines])
    uses = documents.select(*row_key(), F.posexplode(F.split(text_or_empty(), "\n")).alias("at", "line")).select(*DOCUMENT, "at", *_line_key())
    parts = uses.join(weights, LINE, "left").select(*DOCUMENT, "at", "n_words", "n_features", "weight")
    if longest > 1:
        crossing = documents.select(*row_key(), _crossing_runs(text_or_empty(), longest, buckets).alias("runs"))
        parts = parts.unionByName(crossing.select(*DOCUMENT, F.size("runs").alias("n_features"), total(F.col("runs")).alias("weight")), allowMissingColumns=True)
    # repeated rows share a key, and each of them has one first line
    exact = lambda name: F.coalesce(F.expr(f"sum({name}) div count_if(at = 0)"), F.lit(0).cast("long")).alias(name)
    return parts.groupBy(*DOCUMENT).agg(exact("n_words"), exact("n_features"), exact("weight"))


def _ranked(rows: DataFrame) -> DataFrame:
    """Add ``place``, from 1 by falling score, then ``doc_id`` (null last): ranked inside groups of bounded size."""
    cuts = even_cuts(rows, "score", rows.count() // ROWS_IN_GROUP + 1)
    grouped = rows.withColumn("group", -count_below(cuts, F.col("score")))
    before = Window.orderBy("group")
    starts = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n")).select("group", (F.sum("n").over(before) - F.col("n")).alias("start"))
    inside = Window.partitionBy("group").orderBy(F.desc("score"), F.col("doc_id").isNull(), "doc_id", "text_key")
    return grouped.join(starts, "group").withColumn("place", F.col("start") + F.row_number().over(inside)).drop("group", "start")


def resample(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, percent: int = 10, seed: int = 2024) -> DataFrame:
    """Every document's ``doc_id, n_words, n_features, weight, score`` and, if drawn, its ``rank``.

    ``percent`` of the documents with ``least_words`` words or more are drawn,
    rounded down.  The noise follows from ``doc_id`` and the seed, so reruns
    agree.  A null text has no words and weight 0, a null id the noise of an
    empty one.  Repeated rows each get their row and can each be drawn.
    """
    weights = weigh_documents(documents, target, longest, buckets)
    noise_source = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(noise_source, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = stored(documents.select("doc_id", *row_key()).join(weights, DOCUMENT).select(
        "doc_id", "text_key", "n_words", "n_features", "weight",
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).cast("long").alias("score")))
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    rank = F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank")
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return _ranked(scored.where(eligible)).select(*columns, rank).unionByName(
        scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank")))
