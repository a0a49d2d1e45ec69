"""Personal data against Python's regular expressions, and the random field on made-up texts."""

import re
import tracemalloc

import numpy as np
import pytest

from meteovisit.llm import personal_data
from tests.llm.rows import ODD_TEXTS, PROSE, documents

# All addresses and numbers are made up for the tests.
PEOPLE = [
    "Write to anna.{0}@mail{0}.example.com or ring +1 (0{0}) 555-77{0} before noon.",
    "The gate at 10.{0}.3.77 answered; the card 4111 1111 1111 1111 paid for berth {0}.",
    "Version {0}.0 of the rules has {0} pages and costs 3.50 in 2021.",
    "Ring +44 20 7946 09{0} or mail b_{0}@x-y.example.org, room {0}.",
]


def plain_scan(text):
    text, spans = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        spans.append((0, *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            spans.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((3, *m.span()))
    return spans


ODD = [
    "a@b a@b.c@d.e.f @x.y é.a@b.c.d", "x" * 700 + "@host.example", "a@b.c" * 300, "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4",
    "4111-1111 1111-1111 4111 1111 1111 1112", "+1 23 (45) 67-89.0 +12345678901234567 +1 2", "9" * 3000, "1 " * 2000, "@" * 500 + "a@b.c", "😀 +1 (017) 555-7713",
    "a@b.cd%e@f.gh+@", "x@y@z.com",
]


@pytest.mark.parametrize("text", ODD + ODD_TEXTS)
def test_fixed_patterns_match_a_plain_scan(text):
    assert personal_data.certain_spans(text or "") == plain_scan(text)


def test_the_field_learns_the_patterns_and_goes_beyond(spark):
    texts = [p.format(i) for i in range(10, 60) for p in PEOPLE] + PROSE + ODD_TEXTS
    weights = personal_data.learn(documents(spark, texts))
    unseen = [p.format(i) for i in range(70, 90) for p in PEOPLE]
    expected = {(t, *s) for t in unseen for s in plain_scan(t)}
    found = {(t, *s) for t in unseen for s in personal_data.best_segments(t, weights)}
    assert len(expected & found) > 0.9 * len(expected) and len(found - expected) < 0.05 * len(found)
    # the phone pattern runs into the address and fails on too many digits
    both = "Ring +1 (017) 555-7713 10.20.30.40 today."
    row = personal_data.personal_spans(documents(spark, [both]), weights).first()
    assert [(s.kind, both[s.start:s.end]) for s in row.certain] == [("ip", "10.20.30.40")]
    assert [(s.kind, both[s.start:s.end]) for s in row.added] == [("phone", "+1 (017) 555-7713")]


def test_clean_odd_and_missing_rows(spark):
    weights = personal_data.learn(documents(spark, PROSE))
    rows = personal_data.personal_spans(documents(spark, PROSE + ODD_TEXTS), weights).collect()
    assert len(rows) == len(PROSE + ODD_TEXTS) and not any(r.certain or r.added for r in rows)
    assert personal_data.personal_spans(documents(spark, PROSE).limit(0), weights).count() == 0


def test_numbers_of_any_length_are_read():
    text = "0" * 5000 + ".0.0.1 and " + "9" * 5000 + ".1.1.1"
    assert (1, 0, 5006) in personal_data.certain_spans(text)


def _every_segmentation(scores, n, first=0):
    """The best total over all ways to cut the tokens from ``first`` into spans and gaps."""
    if first == n:
        return 0.0
    rest = [_every_segmentation(scores, n, first + 1)]
    return max(rest + [scores[first][k] + _every_segmentation(scores, n, first + k + 1) for k in range(min(personal_data.LONGEST_SPAN, n - first))])


def test_chosen_spans_beat_every_other_segmentation():
    pick = np.random.default_rng(3)
    for text in ("a@b.cc 12-3", "+38 044 12", "1.2.3.4 x", "4,5;6 @"):
        for _ in range(5):
            weights = pick.normal(size=(personal_data.N_FEATURES, 4))
            edges, features = personal_data.span_features(text)
            scores = np.where(features[..., 0], (features.astype(np.float32) @ weights.astype(np.float32)).max(axis=2), -np.inf)
            at = {edge: i for i, edge in enumerate(edges)}
            spans = personal_data.best_segments(text, weights)
            total = sum(scores[at[a], at[b] - at[a] - 1] for _, a, b in spans)
            assert abs(total - _every_segmentation(scores, len(features))) < 1e-4


def test_long_windows_are_scored_in_pieces():
    pick = np.random.default_rng(4)
    text = "".join(pick.choice(list("1234567890  .-@+(,;ab"), 3000))
    for _ in range(4):
        weights = pick.normal(size=(personal_data.N_FEATURES, 4))
        whole = personal_data.best_segments(text, weights, piece=10_000)
        assert whole and all(personal_data.best_segments(text, weights, piece) == whole for piece in (16, 37, 512))
    tracemalloc.start()
    personal_data.find_spans("1,2;" * 50_000, weights)
    assert tracemalloc.get_traced_memory()[1] < 100 * 2**20
    tracemalloc.stop()
