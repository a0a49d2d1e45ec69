"""The jobs over a small folder of tables: columns whose values follow from the texts by plain rules."""

import hashlib
import zlib

import pytest

from meteovisit.llm import jobs
from tests.llm.rows import ODD_TEXTS, PROSE, documents


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # made-up contact details
    texts = ODD_TEXTS + PROSE * 3 + ["Write to ann@example.org or 10.0.0.1, then b.c@example.net"]
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    documents(spark, PROSE[:2]).select("doc_id", "text").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_quality_and_languages(spark, folder):
    path, texts = folder
    judged = {r.doc_id: r for r in jobs.judge_quality(spark, path).collect()}
    assert all(judged[i].base_failed for i, t in enumerate(texts) if len((t or "").split()) < 20)
    assert all(not r.kept for r in judged.values() if r.base_failed)
    named = {r.doc_id: r for r in jobs.identify_languages(spark, path).collect()}
    assert all(named[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in range(len(texts)))
    assert all((named[i].lang_pred == "und") == (not any(c.isalpha() for c in t or "")) for i, t in enumerate(texts))


def test_digests(spark, folder):
    path, texts = folder
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r.doc_id: r.decoded_sha256 for r in jobs.encode_documents(spark, path).collect()} == {i: sha(t or "") for i, t in enumerate(texts)}
    last = len(texts) - 1
    spans = [("email", "ann@example.org"), ("email", "b.c@example.net"), ("ip", "10.0.0.1")]
    listed = ",".join(f"{kind}:{texts[last].index(s)}:{texts[last].index(s) + len(s)}" for kind, s in spans)
    found = {r.doc_id: r for r in jobs.find_personal_data(spark, path).collect()}[last]
    assert (found.n_email, found.n_ip, found.base_sha256) == (2, 1, sha(listed))
    printed = {r.doc_id: r for r in jobs.fingerprint_texts(spark, path).collect()}
    text, following = texts[5], texts[4]
    cut = len(text) // 3
    assert printed[5].edited_sha256 == sha(text[:len(text) - cut] + following[:cut]) and printed[7].fingerprint == printed[8].fingerprint


def test_drawn_documents(spark, folder):
    path, texts = folder
    rows = jobs.draw_by_target(spark, path).collect()
    drawn = [r["rank"] for r in rows if r["rank"]]
    long_enough = sum(r.n_features >= 20 for r in rows)
    assert len(rows) == len(texts) and sorted(drawn) == list(range(1, long_enough // 10 + 1))
