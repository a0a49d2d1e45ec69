"""Small helpers that the corpus operators share."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARACTERS = " \t\n\x0b\x0c\r"
# No array in Spark holds more elements than this power of two.
LONGEST_ARRAY_LOG2 = 31


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` mentions it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_total(numbers: Column) -> Column:
    """Inclusive running totals of an array, by doubling the distance added in each step."""
    def add(step: int):
        # a step as long as the array adds nothing, so short arrays pass through
        return lambda n: F.when(F.size(n) <= step, n).otherwise(
            F.transform(n, lambda x, i: x + F.coalesce(F.get(n, i - step), F.lit(0))))

    for power in range(LONGEST_ARRAY_LOG2):
        numbers = bind(numbers, add(1 << power))
    return numbers


def constant_numbers(numbers: list[int]) -> Column:
    """Whole numbers as one constant array, however many there are."""
    return F.from_json(F.lit(json.dumps(numbers)), "array<bigint>")


def count_below(cuts: list[int], value: Column) -> Column:
    """How many of the sorted ``cuts`` are smaller than ``value``, by binary search; 0 for null."""
    steps = [1 << power for power in reversed(range(len(cuts).bit_length()))]
    known = constant_numbers(cuts)
    return F.aggregate(constant_numbers(steps), F.lit(0).cast("long"),
                       lambda at, step: F.when(F.get(known, (at + step - 1).cast("int")) < value, at + step).otherwise(at))


def even_cuts(df: DataFrame, column: str, groups: int) -> list[int]:
    """Distinct sorted values of a whole-number column that cut its rows into about ``groups`` equal groups."""
    if groups < 2:
        return []
    shares = F.from_json(F.lit(json.dumps([i / groups for i in range(1, groups)])), "array<double>")
    return sorted(set(df.agg(F.percentile_approx(column, shares, F.lit(100 * groups))).first()[0] or []))


def row_key() -> list[Column]:
    """A 128-bit key of a document row, never null; rows equal in id and text share it."""
    return [F.xxhash64("doc_id").alias("id_key"), F.xxhash64(text_or_empty()).alias("text_key")]


def with_row_key(documents: DataFrame) -> DataFrame:
    """The key of every row beside the row itself, kept in ``document`` so that no names clash."""
    return documents.select(*row_key(), F.struct("*").alias("document"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, else one inside the warehouse."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


_FOLDERS: WeakKeyDictionary[DataFrame, object] = WeakKeyDictionary()


def stored(df: DataFrame, replaces: Iterable[DataFrame] = ()) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.  ``replaces`` names earlier results of this function
    that nothing reads any more once ``df`` is written: their files go at
    once, all others when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(context._jsc.hadoopConfiguration())
    files.deleteOnExit(target)
    for old in replaces:
        files.delete(_FOLDERS.pop(old), True)
    result = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[result] = target
    return result
