"""Encoding against the vocabulary's own library, and the way back."""

import os
import random

import numpy as np
import pytest

from meteovisit.llm import bpe
from tests.llm.rows import ODD_TEXTS, PROSE, documents

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_documents_encode_like_the_library_and_decode_to_themselves(spark, library):
    texts = ODD_TEXTS + PROSE + ["a<|endoftext|> b<|endoftext|>", "I'll we've  \n\n  x y z", "ab" * 30_000, "數據 данные 1234567 ½²"]
    rows = bpe.encode_documents(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text and row.n_tokens == len(row.ids) // 4
    assert bpe.encode_documents(documents(spark, texts).limit(0)).count() == 0


def test_ids_stay_exact_beside_null(spark):
    large = 2**53 + 1
    rows = bpe.encode_documents(documents(spark, PROSE[:2], ids=[large, None]).coalesce(1)).collect()
    assert {r.doc_id for r in rows} == {large, None}


def test_merging_takes_the_leftmost_lowest_rank():
    pick = random.Random(3)
    ranks = {(a, b): i for i, (a, b) in enumerate(pick.sample([(a, b) for a in range(12) for b in range(12)], 60))}
    results = [pick.randrange(12) for _ in ranks]
    for _ in range(300):
        ids = [pick.randrange(12) for _ in range(pick.choice([1, 2, 5, 40, 1500 if _ < 3 else 70]))]
        plain = list(ids)
        while found := [(ranks[p], i) for i, p in enumerate(zip(plain, plain[1:])) if p in ranks]:
            rank, i = min(found)
            plain[i : i + 2] = [results[rank]]
        assert bpe.merge_pairs(ids, ranks, results) == plain
