"""Fingerprints of documents from the content words that follow common words.

Common words such as articles stand all over a running text but hardly in
menus and lists.  So they serve as anchors: each occurrence, with the next
content words behind it, is a signature, and the set of a text's signatures
is its fingerprint.  Texts are alike as far as their sets overlap (Jaccard).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteovisit.llm.common import bind, count_below, even_cuts, text_or_empty

ROWS_IN_GROUP, MOST_GROUPS = 5_000, 100_000


def _words(text: Column) -> Column:
    """Runs of letters and digits, A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), r"[^\p{L}\p{N}]+"), "")


def common_words(documents: DataFrame, count: int = 32) -> list[str]:
    """The ``count`` most frequent words over all texts, ties in code point order."""
    words = documents.select(F.explode(_words(text_or_empty())).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return [row.word for row in words.orderBy(F.desc("n"), "word").limit(count).collect()]


def signatures(text: Column, anchors: list[str], chain: int = 2) -> Column:
    """The sorted set of a text's signatures, as numbers of 32 bits.

    A text with words but without a whole chain has one signature, made of
    all its words; one without words has none.
    """
    common = F.array(*map(F.lit, anchors)).cast("array<string>")
    short = lambda hashed: F.shiftrightunsigned(hashed, 32)

    def of_words(words: Column) -> Column:
        places = F.array_compact(F.transform(words, lambda word, i: F.when(F.array_contains(common, word), i)))
        content = F.filter(words, lambda word: ~F.array_contains(common, word))

        def of_content(content: Column) -> Column:
            # place - i content words stand before the i-th anchor
            whole = F.filter(F.transform(places, lambda place, i: F.struct(place.alias("place"), (place - i).alias("next"))),
                             lambda anchor: anchor["next"] + chain <= F.size(content))
            return F.transform(whole, lambda anchor: short(F.xxhash64(
                F.get(words, anchor["place"]), F.slice(content, anchor["next"] + 1, chain))))

        return bind(bind(content, of_content), lambda found: F.when(F.size(found) > 0, F.array_sort(F.array_distinct(found))).when(
            F.size(words) > 0, F.array(short(F.xxhash64(words)))).otherwise(found))

    return bind(_words(text), of_words)


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets, 1 for two empty ones.

    It can't exceed the ratio of their sizes; where that is below ``least``,
    the sets aren't compared and the result is 0.
    """
    low, high = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(high == 0, 1.0).when(low < least * high, 0.0).otherwise(shared / (low + high - shared))


def fingerprint_documents(documents: DataFrame, anchors: list[str], chain: int = 2) -> DataFrame:
    """``doc_id``, ``text`` and ``signatures`` of every row; a null text counts as empty."""
    return documents.select("doc_id", text_or_empty().alias("text")).withColumn("signatures", signatures(F.col("text"), anchors, chain))


def with_next_document(printed: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_signatures``: those of the row with the next smaller ``doc_id``.

    Null ids come after all others, and the first row follows the last.  Rows
    are cut into groups of about equal size by id.  The row at the end of each
    group is copied to the start of the next, so every row finds its
    neighbour inside its group.
    """
    total, largest = printed.select("doc_id").agg(F.count(F.lit(1)), F.max("doc_id")).first()
    cuts = even_cuts(printed, "doc_id", min(total // ROWS_IN_GROUP + 1, MOST_GROUPS))
    own = count_below(cuts, F.col("doc_id"))
    is_cut = count_below(cuts, F.col("doc_id") + 1) > own if cuts else F.lit(False)
    place = lambda group, copied: F.struct(group.alias("group"), F.lit(copied).alias("copied"))
    places = F.array_compact(F.array(
        place(own, False), F.when(is_cut, place(own + 1, True)),
        F.when(F.col("doc_id").eqNullSafe(F.lit(largest)), place(F.lit(0).cast("long"), True))))
    upward = Window.partitionBy("group").orderBy(F.desc("copied"), F.asc_nulls_first("doc_id"), "text")
    return (
        printed.select("*", F.explode(places).alias("at")).select("*", "at.*").drop("at")
        .withColumns({f"next_{c}": F.lag(c).over(upward) for c in ("text", "signatures")})
        .where("not copied").drop("group", "copied"))


def compare_after_edits(documents: DataFrame, anchors: list[str], chain: int = 2, share: int = 3) -> DataFrame:
    """Every document's signatures beside those of an edited text, to see how well fingerprints survive edits.

    The edit replaces the last ``1 / share`` of a text, rounded down, by the
    start of the next document.  ``near_edited`` and ``near_next`` are the
    likeness to the edited text and to that next document.
    """
    length = F.char_length("text")
    cut = F.floor(length / share).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - cut), F.substring("next_text", F.lit(1), cut))
    return (
        with_next_document(fingerprint_documents(documents, anchors, chain))
        .withColumn("edited_text", edited).withColumn("edited_signatures", signatures(F.col("edited_text"), anchors, chain))
        .select("doc_id", "text", "edited_text", "signatures", "edited_signatures",
                likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
                likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next")))
