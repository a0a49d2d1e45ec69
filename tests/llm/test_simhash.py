"""Near duplicates against comparing all pairs of fingerprints bit by bit."""

import random

import numpy as np
import xxhash

from meteovisit.llm import simhash
from tests.llm.rows import ODD_TEXTS, PROSE, documents


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """The smallest index reachable from each fingerprint."""
    root = list(range(len(prints)))
    for _ in prints:
        changed = False
        for i, p in enumerate(prints):
            least = min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= distance)
            changed |= least < root[i]
            root[i] = min(root[i], least)
        if not changed:
            return root
    return root


def test_components_match_all_pairs(spark):
    pick = random.Random(2)
    base = " ".join(PROSE * 3).split()
    texts = list(ODD_TEXTS) + ["ÀB Cd E", "àb cd e"]
    for _ in range(90):
        words = list(base) if pick.random() < 0.7 else pick.sample(base, 60)
        for _ in range(pick.randint(0, 6)):
            words[pick.randrange(len(words))] = pick.choice(["x", "Y", "zz"])
        texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == plain_components(prints, 4)


def test_no_link_is_lost_in_chains_and_large_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MOST_IN_BLOCK", 50)
    pick, values = random.Random(4), set()
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(40):  # a chain: neighbours are near, ends are far apart
            values.add(value)
            for _ in range(pick.randint(1, 5)):
                value ^= 1 << pick.randrange(64)
    values = sorted(values)
    frame = spark.createDataFrame([(v,) for v in np.array(values, np.uint64).view(np.int64).tolist()], "print long")
    roots = {r.node: r.root for r in simhash.connect(simhash.near_links(frame, 4)).collect()}
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    expected = plain_components(values, 4)
    groups = {}
    for v, e in zip(signed, expected):
        groups.setdefault(e, set()).add(roots.get(v, v))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_repeated_and_null_ids_and_empty_tables(spark):
    frame = documents(spark, [PROSE[0]] * 3 + [None], ids=[4, 4, None, None])
    rows = simhash.near_duplicates(frame).collect()
    assert sorted(str(r.component_id) for r in rows) == ["4", "4", "4", "None"]
    assert simhash.near_duplicates(frame.limit(0)).count() == 0
