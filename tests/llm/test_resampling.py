"""Weighing and drawing documents against a plain statement of the same rules."""

import hashlib
import math
import re
import zlib
from collections import Counter

from meteovisit.llm import resampling
from tests.llm.rows import ODD_TEXTS, PROSE, documents

BUCKETS = 50


def plain_features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % BUCKETS for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(rows, target, longest, least_words, percent):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(plain_features(text, longest)[1])
    for text in target:
        wanted.update(plain_features(text, longest)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + BUCKETS) / ((corpus[b] + 1) * (t + BUCKETS)))) for b in range(BUCKETS)}
    result = []
    for doc_id, text in rows:
        n_words, found = plain_features(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        result.append([doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    eligible = sorted((r for r in result if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(eligible[:len(eligible) * percent // 100], 1):
        row[5] = rank
    return sorted(map(str, map(tuple, result)))


def test_draws_equal_a_plain_draw(spark, monkeypatch):
    monkeypatch.setattr(resampling, "ROWS_IN_GROUP", 4)
    texts = ODD_TEXTS + [f"{PROSE[i % 4]}\n{PROSE[i % 3]}\n\nÉcole {i}\nshort" for i in range(30)] + ["a\nb\nc d\ne " * 9]
    ids = [None if i == 5 else i for i in range(len(texts))]
    target = [PROSE[0], PROSE[2] + "\n" + PROSE[0], None]
    for longest in (1, 3):
        got = resampling.resample(documents(spark, texts, ids=ids), documents(spark, target), longest, BUCKETS, 20, 30)
        assert sorted(str(tuple(r)) for r in got.collect()) == plain_draw(list(zip(ids, texts)), target, longest, 20, 30)


def test_repeated_and_no_rows(spark):
    target = documents(spark, PROSE)
    rows = resampling.resample(documents(spark, PROSE[:1] * 3, ids=[4, 4, 4]), target, percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and len({(r.n_words, r.weight) for r in rows}) == 1
    assert rows[0].n_words == plain_features(PROSE[0], 1)[0]
    assert resampling.resample(target.limit(0), target).count() == 0
