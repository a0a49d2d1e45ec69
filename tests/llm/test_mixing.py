"""The mix against targets that plain Python shares out step by step."""

from collections import defaultdict

import pytest

from meteovisit.llm import mixing
from tests.llm.rows import PROSE, documents


def share_out(sizes, weights=(1, 2, 3)):
    """Give everything by weight, cut at three times the size, give the excess to the others, repeat."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s]} - full
        if not above:
            return target
        full |= above


def mixture():
    texts, sources = [], []
    for source, n in (("a", 400), ("b", 30), ("c", 90), (None, 15), ("é", 2), ("none", 3)):
        for i in range(n):
            texts.append(" ".join((PROSE[i % 4] + f" {i}").split()[: 3 + i % 15]) if source != "none" else [None, "", " "][i])
            sources.append(source)
    return texts, sources


def test_mix_meets_its_targets(spark):
    texts, sources = mixture()
    rows = mixing.mix_sources(documents(spark, texts, sources=sources)).collect()
    assert len(rows) == len(texts)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(share_out(sizes))
    assert all(abs(taken[s] - target[s]) <= 10 for s in sizes)


def test_reruns_agree_and_empty_tables_work(spark):
    texts, sources = mixture()
    frame = documents(spark, texts + texts[:50], sources=sources + sources[:50], ids=[*range(len(texts)), *range(50)])
    one, two = (sorted(map(str, mixing.mix_sources(f).collect())) for f in (frame, frame.repartition(5)))
    assert one == two and len(one) == len(texts) + 50
    assert mixing.mix_sources(frame.limit(0)).count() == 0
    assert {r.taken for r in mixing.mix_sources(documents(spark, [None, ""])).collect()} == {0}


def test_long_documents_are_taken_by_their_own_chances(spark):
    sizes = [(5, 10, 20, 400)[i % 4 if i % 40 else 3] if i % 4 != 3 else 15 for i in range(6000)]
    texts = [" ".join(["word"] * (n - 1) + [str(i)]) for i, n in enumerate(sizes)]
    rows = mixing.mix_sources(documents(spark, texts, sources=["ab"[i % 7 > 2] for i in range(6000)])).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.source, r["size"]].append((r.chance, r.copies))
    for source in "ab":
        mine = [r for r in rows if r.source == source]
        certain = int(mine[0].target / mine[0].source_size)
        wanted = mine[0].target - certain * mine[0].source_size
        assert wanted > 0 and sum(r.chance * r["size"] for r in mine) == pytest.approx(wanted)
        rates = {r.chance / r["size"] for r in mine if r.chance < 1}
        assert max(rates) == pytest.approx(min(rates)) and all(r.chance == 1 or r.chance <= max(rates) * r["size"] * 1.001 for r in mine)
        for (name, _), group in groups.items():
            if name == source:
                chance, taken = group[0][0], sum(copies - certain for _, copies in group) / len(group)
                assert abs(taken - chance) <= 4 * (chance * (1 - chance) / len(group)) ** 0.5 + 0.01


def test_sources_that_match_their_weights_stay_as_they_are(spark):
    rows = mixing.mix_sources(documents(spark, ["one two"] * 60, sources=["a" if i % 3 == 0 else "b" for i in range(60)])).collect()
    assert {(r.source, r.target, r.copies) for r in rows} == {("a", 40, 1), ("b", 80, 1)}
