"""Secrets in documents, and whether each is in use or a widely copied example.

A credential that leaked is used by one owner or a few that share it, in any
number of files; an example from a manual is pasted everywhere.  So candidates
are hashed, and the share of the corpus's owners that wrote them into texts of
their own separates the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteovisit.llm.common import bind, running_total, stored, text_or_empty

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# kind, pattern, group holding the secret, least length of that group
CERTAIN_KINDS = (
    ("assign", ASSIGNMENT, 2, 8),
    ("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
)
# Long strings that mix upper case, lower case and digits: secrets only if they aren't spread widely over owners.
OPAQUE = "[A-Za-z0-9+/_-]{24,}"
KINDS = [kind for kind, *_ in CERTAIN_KINDS] + ["opaque"]


def find_spans(text: Column, pattern: str, group: int, least: int, kind: str) -> Column:
    """Non-overlapping matches as structs (start, rank, kind, end, secret), in code points.

    The text between matches and the matches themselves take turns, so the
    running total of their lengths gives every start and end.
    """
    regex = F.lit(pattern)

    def located(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        secrets = F.regexp_extract_all(text, regex, F.lit(group)) if group else found
        both = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, hit: gap + F.length(hit))
        return bind(
            running_total(both),
            lambda ends: F.zip_with(
                F.zip_with(ends, found, lambda end, hit: F.struct(
                    (end - F.length(hit)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                    F.lit(kind).alias("kind"), end.alias("end"))),
                secrets, lambda at, secret: F.struct(at["start"], at["rank"], at["kind"], at["end"],
                                                     secret.alias("secret"))),
        )

    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int,secret:string>>)")
    spans = bind(F.regexp_extract_all(text, regex, F.lit(0)),
                 lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none))
    return F.filter(spans, lambda s: F.length(s["secret"]) >= least)


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(
    documents: DataFrame,
    owner: str = "source",
    most_owners: int = 2,
    most_owners_share: float = 0.1,
) -> DataFrame:
    """One row per document with its secrets and how the corpus uses them.

    ``spans`` holds ``assign``, ``access`` and ``hex`` matches whatever their
    use, and ``opaque`` strings only if they look live.  Examples are what more
    than ``most_owners`` owners hold, and more than ``most_owners_share`` of all
    owners in the corpus.  Equal texts count for one owner, so copying a
    document to another owner changes nothing.  ``n_live`` and ``n_example``
    split all candidates by the same test.

    A null text counts as empty, a null owner as an owner of its own.
    Repeated rows each get their row.
    """
    text = F.col("text")
    scanned = stored(
        documents.select("doc_id", F.col(owner).alias("owner"), text_or_empty().alias("text"))
        .select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "owner", F.xxhash64("text").alias("text_key"),
            *[find_spans(text, pattern, group, least, kind).alias(kind) for kind, pattern, group, least in CERTAIN_KINDS],
            F.filter(find_spans(text, OPAQUE, 0, 24, "opaque"), lambda s: s["secret"].rlike("[0-9]")
                     & s["secret"].rlike("[a-z]") & s["secret"].rlike("[A-Z]")).alias("opaque"))
        .withColumn("certain", F.concat(*KINDS[:-1]))
        .withColumn("opaque", F.filter("opaque", lambda s: ~F.exists(
            "certain", lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))))
        .select("row", "doc_id", "owner", "text_key",
                F.transform(F.concat("certain", "opaque"), lambda s: F.struct(
                    s["start"], s["rank"], s["kind"], s["end"], F.sha2(s["secret"], 256).alias("hash"))).alias("found"))
    )
    uses = scanned.where(F.size("found") > 0).select("row", "owner", "text_key", F.explode("found").alias("span"))
    # Counting in three steps keeps a secret that a third of all rows share spread over many tasks.
    frequency = (
        uses.groupBy(F.col("span.hash").alias("hash"), "text_key").agg(F.min("owner").alias("owner"))
        .select("hash", "owner").distinct()
        .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"))
    )
    all_owners = scanned.select("owner").distinct().agg(F.count(F.lit(1)).alias("all_owners"))
    live = (F.col("owners") <= most_owners) | (F.col("owners") <= most_owners_share * F.col("all_owners"))
    judged = (
        uses.withColumn("hash", F.col("span.hash")).join(frequency.crossJoin(F.broadcast(all_owners)), "hash")
        .select("row", "span", live.alias("live"))
        .groupBy("row").agg(
            F.collect_list(F.when((F.col("span.kind") != "opaque") | F.col("live"), F.col("span"))).alias("spans"),
            F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_example"))
    )
    certain = F.filter("found", lambda s: s["kind"] != "opaque")
    spans = F.coalesce("spans", F.filter("found", lambda s: F.lit(False)))
    return scanned.join(judged, "row", "left").select(
        "doc_id",
        *[_count(kind) for kind, *_ in CERTAIN_KINDS],
        F.sha2(_listing(certain), 256).alias("base_sha256"),
        _listing(spans).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_example", F.lit(0)).alias("n_example"),
    )
