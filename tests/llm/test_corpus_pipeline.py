"""The corpus stages on a small made-up corpus with copies, odd rows and clashing column names."""

import corpus_pipeline
from meteovisit.llm.common import stored
from tests.llm.rows import ODD_TEXTS, PROSE, documents


def test_stages_keep_columns_and_take_effect(spark):
    passage = "\n".join(PROSE)
    own = [f"Entry {i}: " + " ".join(PROSE[i % 4].split()[i % 7:]) + f" Signed {i * 37} at gate {i}." for i in range(60)]
    near = " ".join(f"crane {i} lifts box {i * 3}" for i in range(80))
    # Capitals every 40 words, so that no passage of 50 words is the same in both.
    near_copy = " ".join(f"{'crane' if i % 8 else 'Crane'} {i} lifts box {i * 3}" for i in range(80))
    texts = own + ODD_TEXTS + [own[0] + "\n" + passage, own[1] + "\n" + passage, near, near_copy + " End"]
    ids = list(range(len(texts)))
    ids[5] = None
    docs = documents(spark, texts, ids=ids, sources=[None if i % 11 == 0 else f"s{i % 3}" for i in ids_or_zero(ids)])
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, ""))
        assert after.columns == docs.columns
        seen[name] = after.collect()
        docs = after
    assert not any(r.text is None or not any(c.isalpha() for c in r.text) for r in seen["language identification"])
    cut = {r.doc_id: r.text for r in seen["line deduplication"]}
    assert sum(PROSE[2] in t.split("\n") for t in cut.values()) == 1
    kept = [r.doc_id for r in seen["near-duplicate removal"]]
    assert len(kept) == len(set(kept)) and len(texts) - 2 in kept and len(texts) - 1 not in kept
    assert {r.doc_id for r in seen["source mixing"]} <= set(kept)
    last = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert len(last) == len(seen["source mixing"]) and all(r.n_tokens > 0 for r in last)


def ids_or_zero(ids):
    return [i or 0 for i in ids]


def test_every_stage_takes_an_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert [stage(spark, docs, "").count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_the_chain_runs_on_a_folder_without_extra_columns(spark, scratch_dir):
    passage = " ".join(PROSE)
    texts = [f"Entry {i}: {' '.join(PROSE[i % 4].split()[i % 7:])} Signed {i * 37}." for i in range(20)] + [f"top {passage}", f"low {passage} end", None]
    documents(spark, texts).select("doc_id", "text", "lang", "source").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert rows and {r.doc_id for r in rows} <= set(range(22)) and all(len(r.ids) == 4 * r.n_tokens for r in rows)


def test_documents_stay_whatever_their_labels_say(spark):
    texts = [*PROSE, "12 34", None]
    for labels in ([None] * 6, ["und"] * 6, ["und", "en"] * 3):
        docs = documents(spark, texts, langs=labels)
        kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
        assert sorted(r.doc_id for r in kept) == [0, 1, 2, 3]
