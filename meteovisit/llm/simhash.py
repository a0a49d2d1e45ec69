"""Near-duplicate documents: SimHash fingerprints within a few bits, linked into components.

If the 64 bits are cut into parts and two fingerprints differ in few bits,
then in at least one part they differ in no more than that part's share.
Correlated bits go to one part, and a dynamic program gives each part the
share that keeps the expected work low; pairs that meet are verified.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteovisit.llm.common import row_key, stored, text_or_empty

BITS = 64
SEED = 42
WORD = regex.compile(rb"[^\x20\x09-\x0D]+")
SHINGLES_AT_ONCE = 1 << 16
MOST_IN_BLOCK = 20_000
COMPARE_AT_ONCE = 1 << 22
KEY_COST = 1000  # comparisons that take as long as shuffling one key


def fingerprint(text: str, shingle: int = 4) -> int:
    """A bit is set if over half of the hashed word shingles have it; only A-Z change to lower case."""
    words = WORD.findall(text.encode("utf-8", "replace").lower())
    if not words:
        return 0
    joined, starts, at = b" ".join(words), [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = [*starts[shingle:], len(joined) + 1] if len(words) >= shingle else [len(joined) + 1]
    counts, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts[i:], ends[i : i + SHINGLES_AT_ONCE])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int("".join("1" if c else "0" for c in counts * 2 > len(ends)), 2)


def fingerprint_documents(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, the row's key and ``print``, its fingerprint as a signed number, for every row."""
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([fingerprint(text, shingle) for text in part], np.uint64).view(np.int64))

    return documents.select("doc_id", *row_key(), F.pandas_udf(compute, "long")(text_or_empty()).alias("print"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and how often each pair of bits is set together, over all rows."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((BITS, BITS)), 0
        for frame in frames:
            bits = np.unpackbits(frame["print"].to_numpy(np.int64).astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(total.ravel(), n)})

    cells = prints.mapInPandas(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    together = np.zeros(BITS * BITS + 1)
    together[cells["cell"]] = cells["n"]
    return int(together[-1]), together[:-1].reshape(BITS, BITS)


def plan_parts(n: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with the distance allowed in each, as ``(bits, share)``.

    The shares of m parts add up to ``distance - m + 1``, a part left out
    counting as -1.  The work of a part is its keys per fingerprint, each with
    its shuffle and the fingerprints expected under it, from how evenly the
    part's bits are set.
    """
    set_share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(set_share * (1 - set_share), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(set_share, set_share)) / np.outer(spread, spread)
    same = np.clip(1 - 2 * set_share * (1 - set_share), 0.5, 1 - 1e-9)
    best: tuple[float, list] = (np.inf, [])
    for m in range(1, distance + 2):
        free, parts = set(range(BITS)), []
        for k in range(m):
            part = [min(free)]
            free -= {part[0]}
            while len(part) < BITS // m + (k < BITS % m):
                part.append(max(free, key=lambda b: (related[b, part].sum(), -b)))
                free.remove(part[-1])
            parts.append(sorted(part))

        def work(part: list[int], share: int) -> float:
            if share < 0:
                return 0.0
            keys = comb(len(part), share)
            under_key = n * float(np.prod(same[part])) * 2.0**share
            return keys * (KEY_COST + under_key)

        # least[s]: cheapest shares, each plus one, of the parts so far that add up to s
        least = {0: (0.0, [])}
        for part in parts:
            step: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, shares) in least.items():
                for share in range(-1, distance - total + 1):
                    option = (cost + work(part, share), [*shares, share])
                    step[total + share + 1] = min(step.get(total + share + 1, (np.inf, [])), option)
            least = step
        cost, shares = least[distance + 1]
        best = min(best, (cost, [(p, s) for p, s in zip(parts, shares) if s >= 0]))
    return best[1]


@lru_cache
def _masks(parts: tuple[tuple[tuple[int, ...], int], ...]) -> list[int]:
    """Bit masks to compare under: every part without any ``share`` of its bits."""
    value = lambda bits: sum(1 << (BITS - 1 - b) for b in bits)
    return [value(bits) - value(out) for bits, share in parts for out in combinations(bits, share)]


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def _spanning_links(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within ``distance``, found breadth first.

    Whatever has been reached is compared no more, so a dense group of n
    costs about n comparisons and n - 1 links, not all its pairs.
    """
    left = values
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            now, reached = np.split(reached, [max(1, COMPARE_AT_ONCE // len(left))]) if len(left) * len(reached) > COMPARE_AT_ONCE else (reached, reached[:0])
            # few at first: one member of a dense group often reaches all others
            now, rest = now[:8], now[8:]
            near = np.bitwise_count(now[:, None] ^ left[None, :]) <= distance
            found = near.any(axis=0)
            if found.any():
                yield now[near[:, found].argmax(axis=0)], left[found]
            reached = np.concatenate([left[found], rest, reached])
            left = left[~found]


def link_sorted(keys: np.ndarray, values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among values with equal keys; equal keys lie together."""
    edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(edges, len(keys)))
    for start, size in zip(edges[sizes > 32], sizes[sizes > 32]):
        yield from _spanning_links(np.unique(values[start : start + size]), distance)
    small = np.repeat(sizes <= 32, sizes)
    keys, values = keys[small], values[small]
    for gap in range(1, min(32, len(keys))):
        same = keys[gap:] == keys[:-gap]
        if not same.any():
            break
        a, b = values[:-gap][same], values[gap:][same]
        near = (np.bitwise_count(a ^ b) <= distance) & (a != b)
        yield a[near], b[near]


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``distance`` bits of each other.

    Fingerprints meet under every mask of the plan.  A key with very many
    members is dealt into blocks and every pair of blocks meets, so no task
    gets more than two blocks of one key, and none of the pairs is skipped.
    """
    masks = [_signed(m) for m in _masks(tuple((tuple(bits), share) for bits, share in plan_parts(*bit_statistics(prints), distance)))]
    keyed = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "value"))
    large = keyed.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_IN_BLOCK).select(
        "mask", "value", F.ceil(F.col("n") / MOST_IN_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), "blocks").cast("int")
    blocks = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)))
    dealt = keyed.join(large, ["mask", "value"], "left").select("print", F.explode(blocks).alias("block"), "mask", "value").select(
        F.xxhash64("mask", "value", "block").alias("key"), "print")

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)  # bits are counted in unsigned numbers
        for frame in frames:
            keys = np.append(keys, frame["key"].to_numpy())
            values = np.append(values, frame["print"].to_numpy().view(np.uint64))
            whole = np.searchsorted(keys, keys[-1])  # the last key may go on in the next frame
            for a, b in link_sorted(keys[:whole], values[:whole], distance):
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
            keys, values = keys[whole:], values[whole:]
        for a, b in link_sorted(keys, values, distance) if len(keys) else ():
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.repartition("key").sortWithinPartitions("key").mapInPandas(link, "a long, b long").distinct()


def connect(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links``: nodes with equal roots are connected.

    Each round points every node at the least neighbour of its neighbourhood
    and keeps one link per node and root, until nothing changes.  Rounds grow
    with the logarithm of the longest chain, not with the size of a component.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        # larger neighbours move to the least one of the neighbourhood
        star = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = star.groupBy("a").agg(F.min("b").alias("least"))
        # then smaller neighbours, and the node itself, do
        links = stored(
            star.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row, with its key.

    Documents are linked if their fingerprints differ in ``distance`` bits or
    fewer; a component is what links connect, named by its smallest
    ``doc_id`` (null only if all its ids are; ``root`` is never null).  Null texts and texts without
    words have fingerprint zero and are linked like any other.  Equal
    fingerprints meet as one, so copies cost no comparisons.
    """
    found = stored(fingerprint_documents(documents, shingle))
    groups = stored(found.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connect(near_links(groups.select("print"), distance))
    rooted = groups.join(roots, groups["print"] == roots["node"], "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("print", "component_id", "root")
    return found.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "root", "id_key", "text_key")


# Workers get this module's functions with the job and need not find the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
