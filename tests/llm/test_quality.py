"""The rule ledger against plain Python, and its policies against single rules."""

import re
from collections import Counter

from meteovisit.llm import quality
from tests.llm.rows import ODD_TEXTS, PROSE, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measure(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


TEXTS = ODD_TEXTS + [
    " ".join(["one two three four five six seven eight nine"] * 3),
    "same " * 40,
    PROSE[0] + " " + PROSE[1] + "\n" + PROSE[0] + "\n" + PROSE[0],
    " ".join(w + "***" for w in PROSE[2].split()),
    PROSE[0].upper().replace(" ", "!! "),
    "|a| <b> & 100% $5 #x",
]


def test_measurements_match_plain_python(spark):
    rows = quality.quality_ledger(documents(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measure(TEXTS[r.doc_id]), TEXTS[r.doc_id]


def test_policies_read_the_stored_bits(spark):
    ledger = quality.quality_ledger(documents(spark, TEXTS + PROSE + [" ".join(PROSE)]))
    kept = {r.doc_id for r in quality.apply_policy(ledger, "v2").where("kept").collect()}
    assert len(TEXTS) + len(PROSE) in kept
    bits = [r.failed_rules for r in ledger.collect()]
    costs = {r.rule: (r.failing, r.only_this_rule) for r in quality.ablate_policy(ledger, "v2").collect()}
    for rule in quality.POLICIES["v2"]:
        bit = quality.mask([rule])
        assert costs[rule] == (sum(b & bit != 0 for b in bits), sum(b == bit for b in bits))


def test_empty_table(spark):
    assert quality.quality_ledger(documents(spark, TEXTS).limit(0)).count() == 0
