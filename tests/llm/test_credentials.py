"""Secrets against a plain scan with Python's regular expressions. All credentials here are made up for the tests."""

import hashlib
import re

from meteovisit.llm import credentials
from tests.llm.rows import ODD_TEXTS, PROSE, documents

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def scan(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return found


def listing(found):
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_certain_kinds_match_a_plain_scan(spark):
    texts = ODD_TEXTS + [
        "token: abc password=longenough1 secret:token=abcdefgh1234",
        "secret: token:abcdefghijk",  # the short first match swallows the second keyword
        'é😀 API_KEY = "' + "0123456789abcdef" * 3 + '" AKIA' + "Q7" * 8 + " AKIAshort",
        "Token = 'a.b-c/d+e_f=' " * 400,
    ]
    rows = credentials.secret_spans(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = scan(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(listing(found).encode()).hexdigest(), texts[row.doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(f[1] == k for f in found) for k in range(3)]
        assert row.spans == listing(found)


def test_opaque_strings_that_most_owners_have_are_examples(spark):
    live, example = "Zk3vQ9xT1bN7mR5wY2pL8sD4", "Ab1Cd2Ef3Gh4Ij5Kl6Mn7Op8"
    texts = [f"{p} key {live if i == 0 else example} end" for i, p in enumerate(PROSE)]
    rows = {r.doc_id: r for r in credentials.secret_spans(documents(spark, texts, sources=["a", "b", None, "c"])).collect()}
    start = texts[0].index(live)
    assert rows[0].spans == f"opaque:{start}:{start + 24}" and (rows[0].n_live, rows[0].n_example) == (1, 0)
    assert all(rows[i].spans == "" and rows[i].n_example == 1 for i in (1, 2, 3))


def test_copies_and_many_texts_of_one_owner_make_no_example(spark):
    copied, busy = "Zk3vQ9xT1bN7mR5wY2pL8sD4", "Hq8sW3eD6rF1tG9yJ4uK7iL2"
    texts = [f"key {copied} end"] * 4 + [f"note {i} key {busy} end" for i in range(30)]
    rows = credentials.secret_spans(documents(spark, texts, sources=["a", "b", "c", "d"] + ["a"] * 30)).collect()
    assert all(r.spans.startswith("opaque:") and (r.n_live, r.n_example) == (1, 0) for r in rows)


def test_an_example_is_spread_over_the_corpus(spark):
    shared = "Zk3vQ9xT1bN7mR5wY2pL8sD4"
    texts = [f"text {i} " + (f"key {shared} end" if i < 4 else "end") for i in range(50)]
    few = credentials.secret_spans(documents(spark, texts, sources=[f"s{i}" for i in range(50)])).where("doc_id < 4").collect()
    many = credentials.secret_spans(documents(spark, texts, sources=[f"s{i % 10}" for i in range(50)])).where("doc_id < 4").collect()
    assert [r.n_live for r in few] == [1] * 4 and [r.n_example for r in many] == [1] * 4


def test_repeated_rows_and_empty_tables(spark):
    same = documents(spark, ["token=abcdefgh99"] * 3, ids=[5, 5, None])
    rows = credentials.secret_spans(same).collect()
    assert [r.spans for r in rows] == ["assign:0:16"] * 3
    assert credentials.secret_spans(same.limit(0)).count() == 0
