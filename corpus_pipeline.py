"""From raw documents to token ids: the corpus stages in order, each written before the next reads it.

Every stage takes ``(spark, documents, source_dir)`` and returns a DataFrame;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteovisit.llm import bpe, language, line_runs, mixing, simhash
from meteovisit.llm.common import stored, with_row_key
from meteovisit.llm.jobs import read_documents

KEY = ["id_key", "text_key"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; the others get the language found in their text, ``und`` if none could be learned."""
    found = language.identify_languages(docs, language.learn(docs, F.col("lang")))
    return found.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; documents left without a word go."""
    cut = line_runs.remove_repeated_runs(docs, least_words=50)
    whole = F.col("removed_words") == 0
    kept = cut.where(whole | (F.size("removed_lines") < F.col("n_lines")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text")))
    return kept.select(docs.columns)


def _distinct_rows(docs: DataFrame) -> DataFrame:
    """Documents with their keys, rows equal in id and text once."""
    same = Window.partitionBy(*KEY).orderBy(*KEY)
    return with_row_key(docs).withColumn("nth", F.row_number().over(same)).where("nth = 1").drop("nth")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate component."""
    components = simhash.near_duplicates(docs, shingle=4, distance=4)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *KEY)).alias("first")
    kept = components.groupBy("root").agg(first).select("first.id_key", "first.text_key")
    return _distinct_rows(docs).join(kept, KEY, "left_semi").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's target weight asks for."""
    copies = mixing.mix_sources(docs).groupBy(*KEY).agg(F.sum("copies").alias("copies")).where("copies > 0")
    return _distinct_rows(docs).join(copies, KEY).select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_documents(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; every stage's result is stored before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
