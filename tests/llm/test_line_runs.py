"""Repeated passages against a search that compares every pair of words."""

import random

from meteovisit.llm import line_runs
from tests.llm.rows import ODD_TEXTS, PROSE, documents


def plain_removal(texts, least):
    """Lines, as lists of words, without the words in a run of enough words that starts earlier in the corpus too."""
    docs = [(t or "").split() for t in texts]
    first, removed = {}, [set() for _ in docs]
    for d, words in enumerate(docs):
        for i in range(len(words) - least + 1):
            if first.setdefault(tuple(words[i:i + least]), (d, i)) != (d, i):
                removed[d].update(range(i, i + least))
    kept = []
    for text, gone in zip(texts, removed):
        place, lines = 0, []
        for line in (text or "").split("\n"):
            words = line.split()
            lines.append([w for i, w in enumerate(words, place) if i not in gone])
            place += len(words)
        kept.append([line for line in lines if line])
    return kept


def kept_lines(frame, least):
    return {r.doc_id: [line.split() for line in (r.text or "").split("\n") if line.split()]
            for r in line_runs.remove_repeated_runs(frame, least).collect()}


def test_removal_matches_a_plain_search(spark):
    pick = random.Random(5)
    pool = ["one", "two words", "three short words", "and four more words", "five words stand in here", *PROSE]
    texts = ["\n".join(pick.choice(pool) for _ in range(pick.randint(0, 12))) for _ in range(40)] + ODD_TEXTS
    texts += [" ".join(pick.choice("ab") for _ in range(300)), "again " * 130]
    for least in (7, 20, 50):
        kept = kept_lines(documents(spark, texts), least)
        assert [kept[i] for i in range(len(texts))] == plain_removal(texts, least)


def test_a_passage_inside_other_lines_goes(spark):
    passage = " ".join(PROSE)
    texts = [f"Before it {passage} after it", f"top\nAnother start {passage} another end\nbottom"]
    rows = {r.doc_id: r for r in line_runs.remove_repeated_runs(documents(spark, texts), 50).collect()}
    assert rows[0].text == texts[0] and rows[1].text == "top\nAnother start another end\nbottom"
    assert (rows[1].removed_lines, rows[1].removed_words, rows[1].n_lines) == ([], len(passage.split()), 3)


def test_blank_lines_stay_with_text_that_stays(spark):
    passage = "\n".join(PROSE)
    texts = [f"first\n\n{passage}\n\nlast", f"\n\nother\n\n{passage}\nend\n", None, ""]
    rows = {r.doc_id: r for r in line_runs.remove_repeated_runs(documents(spark, texts), 50).collect()}
    assert [rows[i].text for i in range(4)] == [texts[0], "\n\nother\n\nend\n", None, ""]
    assert rows[1].source == "s1" and rows[1].removed_lines == [2, 3, 4, 5] and rows[0].removed_lines == []


def test_copies_share_a_fate_only_with_their_own_id(spark):
    passage = "\n".join(PROSE)
    rows = line_runs.remove_repeated_runs(documents(spark, [passage] * 4, ids=[3, 3, 8, None]), 50).collect()
    assert sorted((r.doc_id or 99, r.text) for r in rows) == [(3, passage), (3, passage), (8, ""), (99, "")]
    assert line_runs.remove_repeated_runs(documents(spark, [passage]).limit(0)).count() == 0


def test_every_word_takes_equally_many_bytes(spark):
    hashes = spark.createDataFrame([([0, 1, -1, 2**63 - 1, -2**63 + 1],), ([],)], "hashes array<bigint>")
    codes = [bytes(r[0]) for r in hashes.select(line_runs._codes(hashes.hashes)).collect()]
    assert [len(c) for c in codes] == [5 * line_runs.CODE, 0]


def test_lines_of_whole_copies_are_counted_from_their_first_line(spark):
    passage = "\n".join(PROSE)
    rows = line_runs.remove_repeated_runs(documents(spark, [f"{gap}{passage}" for gap in ("", "", "\n \n")]), 50).collect()
    found = {r.doc_id: (r.text, r.n_lines, r.removed_lines) for r in rows}
    n = len(PROSE)
    assert found[0] == (passage, n, []) and found[1] == ("", n, list(range(n)))
    assert found[2][1] == n
