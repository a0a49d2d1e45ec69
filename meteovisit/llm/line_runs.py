"""Removing passages that repeat across documents: every passage stays where it first occurs.

Every word starts a suffix of its text.  Suffixes that share their first
``least_words`` words form an interval of the corpus's suffix array; its
first member in corpus order is the original, the others are copies.  As in
prefix doubling, short prefixes are compared first, and only suffixes that
share one go on to the full length.  Intervals need no order among them:
grouping by hash takes the place of sorting.

Few suffixes have to meet.  Each belongs to the first word at or behind its
start that the word's own hash chooses, the rarer choice first; the short prefix that starts there is
its anchor.  Neighbours with the same anchor form a block.  Suffixes can be
equal only if their anchors are, and equal blocks hold equal suffixes, so
single suffixes are compared only where an anchor stands in blocks that differ.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteovisit.llm.common import GAP_CHARACTERS, bind, row_key, split_words, stored, text_or_empty, with_row_key

DOCUMENT = ["id_key", "text_key"]
# Splits before every line that holds a word, so blank lines stay with the line above them.
LINE_START = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"
# Splits after every word, so white space stays with the word behind it.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
# One word in so many starts an anchor; where none of these is in reach, one in the next number does.
ANCHOR_SPACINGS = (22, 7)
# Bytes for each word: the hexadecimal digits of its hash.
CODE = 16
# Stands for a removed word until its line is known to keep others; a mark that the text holds itself is set apart.
MARK = "﷐"
REMOVED, OWN = f"{MARK}-", f"{MARK}+"
NO_PLACES = "cast(array() as array<int>)"


def _word_hashes(text: Column) -> Column:
    return F.transform(split_words(text), lambda word: F.xxhash64(word))


def _codes(hashes: Column) -> Column:
    """Word hashes as one row of bytes, ``CODE`` for each, because any stretch of bytes is cut out and hashed at once."""
    # with its highest bit set, a number has all its digits
    return F.array_join(F.transform(hashes, lambda word: F.hex(word.bitwiseOR(F.lit(-2**63)))), "").cast("binary")


def _prefix(codes: Column, start: Column, length: Column | int) -> Column:
    return F.xxhash64(F.substring(codes, start * CODE + 1, F.lit(length) * CODE))


def blocks(text: Column, least_words: int) -> Column:
    """Blocks of suffixes with ``least_words`` words or more: first and last start, the anchor's hash, a hash of all words.

    A suffix without a chosen word in reach is a block and an anchor of its own.
    """
    length = max(1, least_words // 6)
    reach = least_words - length

    def of(words: Column, codes: Column) -> Column:
        def alone(start: Column) -> Column:
            return bind(_prefix(codes, start, least_words), lambda whole: F.struct(
                start.alias("start"), start.alias("last"), whole.alias("anchor"), whole.alias("block")))

        def cover(begin: Column, final: Column, spacings: tuple[int, ...]) -> Column:
            """Blocks of the suffixes from ``begin`` to ``final``."""
            if not spacings:
                return F.transform(F.sequence(begin, final), alone)
            picked = F.filter(F.sequence(begin, final + reach), lambda i: F.pmod(F.get(words, i), F.lit(spacings[0])) == 0)

            def between(edges: Column) -> Column:
                behind_previous = lambda i: F.coalesce(F.get(edges, F.when(i > 0, i - 1)) + 1, begin)
                spans = F.transform(edges, lambda edge, i: F.struct(
                    F.greatest(behind_previous(i), edge - reach).alias("start"), F.least(edge, final).alias("last"), edge.alias("edge")))
                near = F.transform(F.filter(spans, lambda s: s["start"] <= s["last"]), lambda s: F.struct(
                    s["start"], s["last"], _prefix(codes, s["edge"], length).alias("anchor"),
                    _prefix(codes, s["start"], s["last"] - s["start"] + least_words).alias("block")))

                def far(edge: Column, i: Column) -> Column:
                    first, last = behind_previous(i), edge - reach - 1
                    return F.when(first <= last, cover(first, last, spacings[1:]))

                return F.concat(near, F.flatten(F.array_compact(F.transform(edges, far))))

            return bind(F.concat(picked, F.array(final + reach + 1)), between)

        return cover(F.lit(0), F.size(words) - least_words, ANCHOR_SPACINGS)

    return bind(_word_hashes(text), lambda words: F.when(
        F.size(words) >= least_words, bind(_codes(words), lambda codes: of(words, codes))))


def later_copies(documents: DataFrame) -> DataFrame:
    """Keys of documents whose whole text an earlier document has; rows equal in id and text are one document."""
    texts = documents.select("doc_id", *row_key(), F.xxhash64(F.lit(1), text_or_empty()).alias("check"))
    place = F.struct(F.col("doc_id").isNull(), "doc_id")
    firsts = texts.groupBy("text_key", "check").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    return texts.join(firsts.drop("last"), ["text_key", "check"]).where(place != F.col("first")).select(*DOCUMENT).distinct()


def _corpus_order() -> Column:
    """A number that grows with (doc_id, null last; text; start): unlike structs, numbers are aggregated without sorting."""
    behind_all = F.lit(Decimal(2**63))
    within = F.shiftleft(F.shiftrightunsigned("text_key", 33), 32) + F.col("start")
    return (F.coalesce(F.col("doc_id").cast("decimal(19,0)"), behind_all) * behind_all + within).cast("decimal(38,0)")


def repeated_runs(documents: DataFrame, copies: DataFrame, least_words: int = 50) -> DataFrame:
    """Later copies in documents outside ``copies``: their keys and ``runs`` of words, structs (first, behind)."""
    texts = documents.select("doc_id", *row_key(), text_or_empty().alias("text"))
    keys, place = ["doc_id", *DOCUMENT], _corpus_order()
    found = stored(
        # the length is a cheap first test: so many words take at least two characters each
        texts.where(F.length("text") >= 2 * least_words - 1)
        .select(*keys, F.explode(blocks(F.col("text"), least_words)).alias("b")).select(*keys, "b.*"))
    anchors = (
        found.groupBy("anchor").agg(F.count("*").alias("places"), (F.min("block") != F.max("block")).alias("differs"))
        .where("places > 1").select("anchor", "differs"))
    shared = stored(found.join(anchors, "anchor").drop("anchor"), replaces=[found])
    originals = shared.groupBy("block").agg(F.min(place).alias("original"))
    judged = stored(
        shared.join(originals, "block").withColumn("later", place != F.col("original")).join(copies, DOCUMENT, "left_anti")
        .where("later or differs").select(*keys, "start", "last", "later"), replaces=[shared])

    open_blocks = judged.where("not later").groupBy(*DOCUMENT).agg(F.collect_set(F.sequence("start", "last")).alias("open"))
    single = bind(_codes(_word_hashes(F.col("text"))), lambda codes: F.transform(F.flatten("open"), lambda start: F.struct(
        start.alias("start"), _prefix(codes, start, least_words).alias("prefix"))))
    suffixes = stored(texts.join(open_blocks, DOCUMENT).select(*keys, F.explode(single).alias("s")).select(*keys, "s.*"))
    intervals = suffixes.groupBy("prefix").agg(F.min(place).alias("original"), F.max(place).alias("final")).where("original != final")
    later = suffixes.join(intervals.drop("final"), "prefix").where(place != F.col("original")).withColumn("last", F.col("start"))
    run = F.struct(F.col("start").alias("first"), (F.col("last") + least_words).alias("behind"))
    return stored(
        judged.where("later").select(*DOCUMENT, run.alias("run")).unionByName(later.select(*DOCUMENT, run.alias("run")))
        .groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set("run")).alias("runs")), replaces=[judged, suffixes])


def _joined(runs: Column) -> Column:
    """Sorted runs as the stretches of words they cover together; a run that starts later also ends later."""
    heads = F.filter(runs, lambda run, i: (i == 0) | (run["first"] > F.get(runs, F.when(i > 0, i - 1))["behind"]))
    tails = F.filter(runs, lambda run, i: (i == F.size(runs) - 1) | (F.get(runs, i + 1)["first"] > run["behind"]))
    return F.zip_with(heads, tails, lambda head, tail: F.struct(head["first"].alias("first"), tail["behind"].alias("behind")))


def _marked(text: Column, stretches: Column) -> Column:
    """The text with a mark in place of every word in ``stretches``."""
    def replaced(pieces: Column) -> Column:
        def up_to(stretch: Column, i: Column) -> Column:
            done = F.coalesce(F.get(stretches, F.when(i > 0, i - 1))["behind"], F.lit(0))
            gone = F.array_join(F.slice(pieces, stretch["first"] + 1, stretch["behind"] - stretch["first"]), "")
            return F.concat(F.slice(pieces, done + 1, stretch["first"] - done),
                            F.array(F.regexp_replace(gone, r"[^\x20\x09-\x0D]+", REMOVED)))

        rest = F.slice(pieces, F.element_at(stretches, -1)["behind"] + 1, F.size(pieces))
        return F.array_join(F.concat(F.flatten(F.transform(stretches, up_to)), rest), "")

    return bind(F.split(F.replace(text, F.lit(MARK), F.lit(OWN)), WORD_END), replaced)


def _has_word(text: Column) -> Column:
    return F.ltrim(text, F.lit(GAP_CHARACTERS)) != ""


def _without_marks(line: Column) -> Column:
    """The line without removed words and the white space before them, null if no other word is left."""
    own_marks = lambda text: F.replace(text, F.lit(OWN), F.lit(MARK))
    kept = bind(F.regexp_replace(line, rf"[\x20\x09-\x0D]*{REMOVED}", ""), lambda rest: F.when(_has_word(rest), own_marks(rest)))
    return F.when(line.contains(REMOVED), kept).otherwise(own_marks(line))


def remove_repeated_runs(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """Documents without the words that copy an earlier passage of ``least_words`` words or more.

    Passages may begin and end inside lines.  Lines that lose all their words
    go, the others keep the rest.  Other columns stay as they are; ``n_lines``
    counts lines with a word, ``removed_lines`` lists the lines that went from
    0, and ``removed_words`` counts the words cut (these replace columns of
    these names).  The earliest document is the one with the smallest
    ``doc_id``, null last.  Passages count as equal whatever white space
    separates their words.  A null or empty text has no words and stays.  Rows
    equal in id and text are one document and get the same result.
    """
    copies = stored(later_copies(documents))
    runs = repeated_runs(documents, copies, least_words)
    removed = stored(
        runs.select(*DOCUMENT, _joined(F.col("runs")).alias("stretches"), F.lit(False).alias("whole"))
        .unionByName(copies.withColumn("whole", F.lit(True)), allowMissingColumns=True), replaces=[runs, copies])
    own = [c for c in documents.columns if c not in ("n_lines", "removed_lines", "removed_words")]
    full = F.col("document.text").cast("string")
    n_words = F.when(F.col("whole"), F.size(split_words(full)))
    # of a whole copy only blank lines ahead of its first word stay
    ahead = F.get(F.split(full, LINE_START, 2), F.lit(0))
    ahead = F.when(F.length(F.btrim(ahead, F.lit(GAP_CHARACTERS))) == 0, ahead)
    places = F.array_compact(F.transform("cut", lambda line, i: F.when(line.isNull(), i)))
    n_lines = F.size(F.filter(F.split(F.coalesce(full, F.lit("")), "\n"), _has_word))
    words_cut = F.aggregate("stretches", F.lit(0).cast("long"), lambda n, s: n + s["behind"] - s["first"])
    gone = F.col("n_words") >= least_words
    shift = F.when(ahead.isNull(), 1).otherwise(0)
    text = (F.when(gone, F.coalesce(ahead, F.lit(""))).when(F.col("cut").isNotNull(), F.array_join("cut", "\n"))
            .otherwise(F.col("document.text")))
    return (
        with_row_key(documents).join(removed, DOCUMENT, "left")
        .withColumns({"n_words": n_words, "n_lines": n_lines, "cut": F.when(F.col("stretches").isNotNull(), F.transform(
            F.split(_marked(full, F.col("stretches")), LINE_START), _without_marks))})
        .select(*[text.alias("text") if c == "text" else F.col("document")[c].alias(c) for c in own],
                F.col("n_lines").cast("long").alias("n_lines"),
                F.when(gone, F.sequence(F.lit(1) - shift, F.col("n_lines") - shift))
                .otherwise(F.coalesce(places, F.expr(NO_PLACES))).alias("removed_lines"),
                F.when(gone, F.col("n_words").cast("long")).otherwise(F.coalesce(words_cut, F.lit(0))).alias("removed_words"))
    )
