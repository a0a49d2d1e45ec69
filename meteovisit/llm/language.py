"""Language identification by error-correcting output codes.

Every language has a codeword.  Each bit of it has a binary classifier over
hashed byte n-grams, and a text gets the language whose codeword loses
least against all classifiers together, so a few wrong bits do no harm.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1 << 16
SIZES = (2, 3)
CHUNK = 1 << 18
SMOOTHING = 0.5
MOST_BITS = 63
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def gram_bins(data: np.ndarray) -> np.ndarray:
    """The bin of every n-gram in an array of bytes."""
    code, bins = np.zeros(len(data), np.uint32), []
    for size in range(1, max(SIZES) + 1):
        code = code[: len(data) - size + 1] * np.uint32(0x01000193) + data[size - 1 :] + np.uint32(1)
        if size in SIZES:
            bins.append((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 16))
    return np.concatenate(bins)


def _chunks(text: str) -> Iterator[np.ndarray]:
    """The bytes of a lower-case text, in overlapping pieces, so that no n-gram is lost and memory stays bounded."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    for start in range(0, len(data), CHUNK):
        yield data[start : start + CHUNK + max(SIZES) - 1]


def codewords(languages: int) -> np.ndarray:
    """+1 / -1 codes, a row per language: all ways to split few languages in two, else random even splits."""
    if languages <= 6:
        return np.array([c for c in product((1, -1), repeat=languages) if c[0] == 1 and -1 in c] or [(1,)]).T
    draw = np.random.default_rng(languages)
    return np.array([draw.permutation(np.arange(languages) % 2 * 2 - 1) for _ in range(MOST_BITS)]).T


def learn(documents: DataFrame, label: Column) -> dict:
    """Fit the bit classifiers to all rows with a text and a non-null ``label``.

    Tasks count n-grams by language and Spark adds the counts up; what
    reaches the driver is one number per language and bin.  A classifier's
    weights are the log odds of an n-gram on the two sides of its bit, where
    each language counts alike, however many texts it has.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for language, text in zip(frame["language"], frame["text"]):
                total = totals.setdefault(language, np.zeros(BINS, np.int64))
                for chunk in _chunks(text):
                    np.add.at(total, gram_bins(chunk), 1)
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"language": language, "bin": used, "n": total[used]})

    counted = (
        documents.select(label.alias("language"), "text").where("language is not null and text is not null")
        .mapInPandas(count, "language string, bin long, n long")
        .groupBy("language", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["language"].unique())
    shares = np.full((len(languages), BINS), SMOOTHING)
    shares[counted["language"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counted["bin"].to_numpy(int)] += counted["n"].to_numpy(float)
    shares /= shares.sum(axis=1, keepdims=True)
    code = codewords(len(languages)) if languages else np.ones((0, 1))
    weights = np.zeros((BINS, code.shape[1]), np.float32)
    if len(languages) > 1:
        for bit in range(code.shape[1]):
            weights[:, bit] = np.log(shares[code[:, bit] > 0].mean(axis=0) / shares[code[:, bit] < 0].mean(axis=0))
    return {"languages": languages, "code": code, "weights": weights}


def identify(text: str | None, model: dict) -> tuple[str, float]:
    """The language of a text and how sure the decoding is, from 0 to 1."""
    if not model["languages"] or text is None or not LETTER.search(text):
        return UNKNOWN, 0.0
    margin, grams = np.zeros(model["code"].shape[1]), 0
    for chunk in _chunks(text):
        bins = gram_bins(chunk)
        margin += model["weights"][bins].sum(axis=0, dtype=np.float64)
        grams += len(bins)
    # N-grams of one text overlap, so evidence grows with the root of their number.
    loss = np.logaddexp(0, -model["code"] * margin / np.sqrt(grams)).sum(axis=1)
    likely = np.exp(loss.min() - loss)
    best = int(loss.argmin())
    return model["languages"][best], float(likely[best] / likely.sum())


def identify_languages(documents: DataFrame, model: dict, ambiguous_below: float = 0.5) -> DataFrame:
    """All columns of ``documents`` with ``lang_pred``, ``score`` and ``ambiguous``.

    Null texts and texts without a letter get ``und`` and score 0.  Equal
    texts get equal results; columns of these three names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(text, shared.value) for text in texts], columns=["lang_pred", "score"])

    # Else a filter on the result would be moved below it and predict once more.
    found = documents.withColumn("lang_pred", predict.asNondeterministic()(F.col("text")))
    return found.withColumns({
        "score": F.col("lang_pred.score"),
        "ambiguous": F.col("lang_pred.score") < ambiguous_below,
        "lang_pred": F.col("lang_pred.lang_pred")})


# Workers get this module's functions with the job and need not find the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
