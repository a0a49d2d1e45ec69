"""Personal data in documents, by fixed patterns and a semi-Markov conditional random field.

The patterns find well-formed addresses and numbers.  The random field scores
whole candidate spans around digits and @ signs by their shape, and dynamic
programming over spans of bounded length chooses boundaries and types
together.  It learns from the patterns' own finds, and adds spans that look
alike but break a pattern, such as phone numbers without a country code.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteovisit.llm.common import text_or_empty

KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
LOCAL_END = re.compile(f"[{LOCAL}]*\\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only, so that long runs cost no more than their length.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile("[0-9@]")
TOKEN = re.compile(r"[0-9]+|[^\W0-9_]+|.", re.DOTALL)
LONGEST_SPAN = 16  # tokens
PIECE = 2048  # tokens scored at once
MARGIN = 40  # characters around a trigger
TRAINING_DOCUMENTS = 400
TRAINING_WINDOWS = 200
LONGEST_WINDOW = 160  # tokens; longer ones are left out of training only


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the fixed patterns as (kind, start, end), ordered."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        # what precedes the @ up to the last match or the last @ before it
        start = at - len(LOCAL_END.search(text[max(done, at - 256) : at])[0])
        if start == at - 256 and start > done:
            while start > done and re.match(f"[{LOCAL}]", text[start - 1]):
                start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((0, start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    if not re.search("[0-9]", text):
        return spans
    spans += [(1, m.start(), m.end()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 40:
            digits = re.sub("[ -]", "", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, m.start(), m.end()))
    return spans + [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and @ signs; stretches that touch are one."""
    start = end = -1
    for trigger in TRIGGER.finditer(text):
        at = trigger.start()
        if end < 0 or at - MARGIN > end:
            if end >= 0:
                yield start, min(end, len(text))
            start = max(at - MARGIN, 0)
        end = at + MARGIN
    if end >= 0:
        yield start, min(end, len(text))


def span_features(text: str) -> tuple[list[int], np.ndarray]:
    """Token edges, and 0/1 features of every span: by first token and length in tokens minus one."""
    tokens = [m.span() for m in TOKEN.finditer(text)]
    edges = [a for a, _ in tokens] + [len(text)]
    n = len(tokens)
    kinds = np.zeros((n + LONGEST_SPAN, 9), np.int64)
    for i, (a, b) in enumerate(tokens):
        c = text[a]
        if "0" <= c <= "9":
            kinds[i, 0], kinds[i, 1], kinds[i, 8] = b - a, 1, b - a > 3 or int(text[a:b]) > 255
        else:
            kinds[i, 2 + (0 if c.isalpha() else 1 + " .@-".find(c) if c in " .@-" else 5)] = 1
    sums = np.concatenate([np.zeros((1, 9), np.int64), kinds.cumsum(axis=0)])
    first, length = np.arange(n)[:, None], np.arange(LONGEST_SPAN)[None, :]
    digits, numbers, letters, spaces, dots, ats, dashes, others, large = np.moveaxis(sums[np.minimum(first + length + 1, n)] - sums[first], 2, 0)
    last = np.minimum(first + length, n - 1)
    solid = (kinds[:n, :3].sum(axis=1) > 0)
    plus = np.array([text[a] == "+" for a, _ in tokens], bool)
    paren = np.array([text[a] == "(" for a, _ in tokens], bool)
    joined_before = np.append(False, solid[:-1] | plus[:-1])
    joined_after = np.append(solid[1:], False)
    only_numbers = (letters == 0) & (ats == 0)
    quad = only_numbers & (numbers == 4) & (dots == 3) & (length == 6)
    luhn = np.zeros((n, LONGEST_SPAN), bool)
    for i, j in zip(*np.nonzero(only_numbers & (digits >= 13) & (digits <= 19) & (dots + others == 0) & (first + length < n))):
        luhn[i, j] = passes_luhn(re.sub("[^0-9]", "", text[edges[i] : edges[i + j + 1]]))
    features = np.stack(np.broadcast_arrays(
        np.ones_like(luhn), digits == 0, (digits > 0) & (digits < 7), (digits >= 7) & (digits < 9), (digits >= 9) & (digits <= 12),
        (digits > 12) & (digits <= 15), (digits > 15) & (digits <= 19), digits > 19, only_numbers, letters > 0,
        (ats == 1) & (dots > 0), ats == 1, ats > 1, quad, quad & (large == 0), luhn, spaces == 0, spaces > 2, dashes > 0, others > 0,
        solid[:, None], plus[:, None], paren[:, None], solid[last], joined_before[:, None], joined_after[last],
        length < 2, length > 8,
    ), axis=2)
    # candidates hold a digit or an @ and neither start nor end with white space
    blank = np.array([text[a].isspace() for a, _ in tokens], bool)
    candidate = (first + length < n) & (digits + ats > 0) & ~blank[:, None] & ~blank[last]
    return edges, features & candidate[:, :, None]


N_FEATURES = 28


def _training_windows(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in texts:
        for text in frame["text"]:
            for start, end in windows(text):
                if end - start <= 4 * LONGEST_WINDOW:
                    yield pd.DataFrame({"text": [text[start:end]]})


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=1)
    return top + np.log(np.exp(x - top[:, None]).sum(axis=1))


def fit(texts: list[str], steps: int = 120, rate: float = 0.7, decay: float = 0.0005) -> np.ndarray:
    """Weights (feature by kind) that make the patterns' own segmentation of the windows most likely."""
    weights = np.zeros((N_FEATURES, len(KINDS)))
    examples = []
    for text in texts:
        edges, features = span_features(text)
        if len(features) <= LONGEST_WINDOW:
            at = {edge: i for i, edge in enumerate(edges)}
            examples.append((features, [(kind, at[a], at[b]) for kind, a, b in certain_spans(text) if a in at and b in at]))
    if not any(spans for _, spans in examples):
        weights[0] = -10.0
        return weights
    count, longest = len(examples), max(len(f) for f, _ in examples)
    gold = np.zeros((N_FEATURES, len(KINDS)))
    rows, places = [], []
    for e, (features, spans) in enumerate(examples):
        first, length = np.nonzero(features[..., 0])
        rows.append(features[first, length])
        places.append(np.stack([np.full(len(first), e), first, length]))
        done = 0
        for kind, a, b in sorted(spans, key=lambda s: s[1:]):
            if a >= done and b - a <= LONGEST_SPAN:
                gold[:, kind] += features[a, b - a - 1]
                done = b
    x, (example, first, length) = np.concatenate(rows).astype(float), np.concatenate(places, axis=1)
    squares = np.full_like(weights, 1e-6)
    for _ in range(steps):
        scores = x @ weights
        by_span = np.full((count, longest, LONGEST_SPAN), -np.inf)
        by_span[example, first, length] = _log_sum(scores)
        # ahead[t]: all segmentations of what precedes token t; behind[t]: of the rest
        ahead, behind = np.full((count, longest + 1), -np.inf), np.full((count, longest + LONGEST_SPAN + 1), -np.inf)
        ahead[:, 0], behind[:, longest] = 0, 0
        for t in range(1, longest + 1):
            k = np.arange(min(t, LONGEST_SPAN))
            ahead[:, t] = _log_sum(np.column_stack([ahead[:, t - 1], ahead[:, t - 1 - k] + by_span[:, t - 1 - k, k]]))
        for t in range(longest - 1, -1, -1):
            behind[:, t] = _log_sum(np.column_stack([behind[:, t + 1], by_span[:, t] + behind[:, t + 1 : t + 1 + LONGEST_SPAN]]))
        around = ahead[example, first] + behind[example, first + length + 1] - ahead[example, longest]
        slope = gold - x.T @ np.exp(scores + around[:, None]) - decay * weights * count
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return weights


def learn(documents: DataFrame) -> np.ndarray:
    """Fit the random field to windows of ``TRAINING_DOCUMENTS`` distinct texts, those with the lowest hashes.

    Only hashes are sorted; the texts are then filtered where they lie.
    """
    texts = documents.select(text_or_empty().alias("text")).where(F.col("text").rlike("[0-9@]"))
    place = F.xxhash64("text")
    lowest = texts.select(place.alias("place")).distinct().orderBy("place").limit(TRAINING_DOCUMENTS)
    last = lowest.agg(F.max("place")).first()[0]
    chosen = (
        texts.where(place <= F.lit(last).cast("long")).mapInPandas(_training_windows, "text string")
        .distinct().orderBy(place, "text").limit(TRAINING_WINDOWS))
    return fit([row.text for row in chosen.collect()])


def best_segments(text: str, weights: np.ndarray, piece: int = PIECE) -> list[tuple[int, int, int]]:
    """The most likely spans of a window as (kind, start, end).

    Spans are scored for ``piece`` first tokens at a time; the next piece
    takes over the scores of spans that may still reach into it, so results
    don't depend on where pieces end.
    """
    edges = np.fromiter((m.start() for m in TOKEN.finditer(text)), np.int64)
    n, edges, weights = len(edges), np.append(edges, len(text)), weights.astype(np.float32)
    best, taken, chosen = np.zeros(n + 1), np.zeros(n + 1, np.int8), np.zeros(n + 1, np.int8)
    scores, kinds, back = np.zeros((0, LONGEST_SPAN), np.float32), np.zeros((0, LONGEST_SPAN), np.int64), np.arange(LONGEST_SPAN)
    for a in range(0, n, piece):
        # features look at one token on either side of a span
        before = min(a, 1)
        features = span_features(text[edges[a - before] : edges[min(a + piece + LONGEST_SPAN, n)]])[1][before : before + piece]
        by_kind = features.astype(np.float32) @ weights
        scores = np.concatenate([scores[-LONGEST_SPAN:], np.where(features[..., 0], by_kind.max(axis=2), -np.inf)])
        kinds = np.concatenate([kinds[-LONGEST_SPAN:], by_kind.argmax(axis=2)])
        behind = a + len(features)
        if not (scores > 0).any():
            best[a + 1 : behind + 1] = best[a]
            continue
        for t in range(a + 1, behind + 1):
            k = back[: min(t, LONGEST_SPAN)]
            rows = t - 1 - k - (behind - len(scores))
            options = best[t - 1 - k] + scores[rows, k]
            top = int(options.argmax())
            if options[top] > best[t - 1]:
                best[t], taken[t], chosen[t] = options[top], top + 1, kinds[rows[top], top]
            else:
                best[t] = best[t - 1]
    spans, t = [], n
    while t > 0:
        first = t - int(taken[t])
        if first < t:
            spans.append((int(chosen[t]), int(edges[first]), int(edges[t])))
        t = min(first, t - 1)
    return spans[::-1]


def find_spans(text: str, weights: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The patterns' spans, and those that the random field adds beside them."""
    certain = certain_spans(text)
    covered = sorted((a, b) for _, a, b in certain)
    starts, ends = np.array([a for a, _ in covered]), np.maximum.accumulate([b for _, b in covered]) if covered else np.array([])
    added = []
    for start, end in windows(text):
        for kind, a, b in best_segments(text[start:end], weights):
            before = int(np.searchsorted(starts, b + start))
            if before == 0 or ends[before - 1] <= a + start:
                added.append((kind, a + start, b + start))
    return certain, added


def personal_spans(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``certain`` and ``added`` spans (kind, start, end; code points) of every row.

    A null text counts as empty; each row is judged by itself, so repeated
    rows get equal results and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    kind = "array<struct<kind:string,start:int,end:int>>"

    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]
        for part in texts:
            found = [find_spans(text, shared.value) if TRIGGER.search(text) else ([], []) for text in part]
            yield pd.DataFrame({"certain": [named(c) for c, _ in found], "added": [named(a) for _, a in found]})

    return documents.select("doc_id", F.pandas_udf(search, f"certain {kind}, added {kind}")(text_or_empty()).alias("found")).select(
        "doc_id", "found.certain", "found.added")


# Workers get this module's functions with the job and need not find the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
