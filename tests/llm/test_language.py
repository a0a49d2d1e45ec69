"""Language identification on held-out sentences put together from small word lists."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteovisit.llm import language
from tests.llm.rows import ODD_TEXTS, documents

WORDS = {
    "en": "the of and that was with ship weather from which there morning would their water".split(),
    "de": "der und nicht eine schiff wetter von welche morgen würde ihre wasser über zwischen".split(),
    "fr": "les des qui était avec navire temps depuis lequel matin leur eau très être où".split(),
}


def sentences(n):
    pick = random.Random(n)
    return [(lang, " ".join(pick.choices(WORDS[lang], k=12))) for lang in WORDS for _ in range(n)]


def test_held_out_accuracy_and_odd_texts(spark):
    train, test = sentences(30), sentences(31)
    learned = documents(spark, [t for _, t in train] + [None, "no label"], langs=[x for x, _ in train] + ["en", None])
    model = language.learn(learned, F.col("lang"))
    assert model["languages"] == ["de", "en", "fr"]
    texts = [t for _, t in test] + ODD_TEXTS + ["123 !?", "long " * 100_000]
    rows = {r.doc_id: r for r in language.identify_languages(documents(spark, texts), model).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    assert np.mean([rows[i].lang_pred == lang for i, (lang, _) in enumerate(test)]) > 0.97
    for i, text in enumerate(texts):
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert rows[i].ambiguous or rows[i].lang_pred != "und"


@pytest.mark.parametrize("n", [2, 3, 4, 6, 9, 40])
def test_codewords_differ(n):
    code = language.codewords(n)
    distances = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
    assert min(distances) >= max(1, code.shape[1] // 4)


def test_nothing_to_learn_from(spark):
    empty = documents(spark, ["x"]).limit(0)
    model = language.learn(empty, F.col("lang"))
    assert language.identify_languages(documents(spark, ["x"]), model).first().lang_pred == "und"
    assert language.identify_languages(empty, model).count() == 0
