"""The corpus operators applied to a folder of Parquet tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteovisit.llm import (
    bpe, clustering, credentials, language, line_runs, mixing, personal_data, quality, resampling, sharding, simhash, spots,
    vector_search,
)
from meteovisit.sources.tables import table_path


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "documents"))


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document, with live-looking opaque strings told from copied examples."""
    return credentials.secret_spans(read_documents(spark, source_dir))


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measurements of every document, the rules it fails and whether the policy keeps it."""
    ledger = quality.apply_policy(quality.quality_ledger(read_documents(spark, source_dir)), "v2")
    base = F.col("failed_rules").bitwiseAND(F.lit(quality.mask(quality.BASE_RULES))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "failed_rules")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in eight shards of a reproducible shuffle, equal in rows."""
    return sharding.assign_shards(read_documents(spark, source_dir), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    return mixing.mix_sources(read_documents(spark, source_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def remove_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier document holds."""
    return line_runs.remove_repeated_runs(read_documents(spark, source_dir)).select(
        "doc_id", "n_lines", F.size("removed_lines").cast("long").alias("n_removed"), "removed_lines", "text")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model of the three quarters of labelled documents not held out."""
    documents = read_documents(spark, source_dir)
    model = language.learn(documents.where(~_held_out()), F.col("lang"))
    return language.identify_languages(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return bpe.encode_documents(read_documents(spark, source_dir)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate component of every document: fingerprints of four-word shingles within four bits."""
    return simhash.near_duplicates(read_documents(spark, source_dir), shingle=4, distance=4).select(
        "doc_id", "fingerprint", "component_id")


def search_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(table_path(source_dir, "embeddings"))
    return vector_search.best_matches(vectors, F.col("vec_id") % 50 == 0, k=5)


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: spans of fixed patterns and those that a learned model adds."""
    documents = read_documents(spark, source_dir)
    spans = personal_data.personal_spans(documents, personal_data.learn(documents))
    order = F.array(*map(F.lit, personal_data.KINDS))

    def listing(found: Column) -> Column:
        ranked = F.array_sort(F.transform(found, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"])))
        return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listing(F.col("certain")), 256).alias("base_sha256"),
                        listing(F.concat("certain", "added")).alias("spans"), F.size("added").cast("long").alias("n_added"))


def draw_by_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark texts."""
    benchmark = spark.read.parquet(table_path(source_dir, "benchmark"))
    return resampling.resample(read_documents(spark, source_dir), benchmark, longest=1, buckets=10_000).select(
        "doc_id", F.col("n_features").cast("long").alias("n_features"), "weight", "score", "rank")


def cluster_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings after three rounds."""
    vectors = spark.read.parquet(table_path(source_dir, "embeddings"))
    return clustering.cluster_vectors(vectors, clusters=16, rounds=3, width=64, scale=64).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def fingerprint_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document, and how alike it stays to the text with its last third replaced."""
    documents = read_documents(spark, source_dir)
    compared = spots.compare_after_edits(documents, spots.common_words(documents))
    printed = lambda found: F.array_join(F.transform(found, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")
    return compared.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        printed(F.col("signatures")).alias("fingerprint"), printed(F.col("edited_signatures")).alias("edited_fingerprint"),
        "near_edited", "near_next")
