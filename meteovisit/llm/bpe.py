"""Byte-level BPE: texts to token ids and back, equal to what the vocabulary's own library gives.

Merging keeps a segment tree over the ranks of adjacent pairs.  Its root
names the leftmost pair of lowest rank; a merge changes three leaves and the
nodes above them, so a piece of n bytes takes O(n log n) steps even where a
text has no spaces.  Nodes have 32 children: most words need one node.
"""

from __future__ import annotations

import json
import os
import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteovisit.llm.common import text_or_empty

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY_FILE = "byte_bpe_50k.json"
NO_PAIR = 1 << 40
FAN = 32
LONGEST_REMEMBERED = 64
MOST_REMEMBERED = 300_000
ROWS_PER_FRAME = 256


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str | None = None) -> dict:
    """Merges, token bytes and special tokens of a vocabulary file (default: in ``TOKENIZER_DIR``)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        content = json.load(file)
    letters, ids = _byte_letters(), content["model"]["vocab"]
    merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in content["model"]["merges"]]
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
    return {
        "ranks": {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)},
        "results": [ids[left + right] for left, right in merges],
        "bytes": [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])],
        "special": special,
        "tokens": tokens | {i: token.encode() for token, i in special.items()},
    }


def merge_pairs(ids: list[int], ranks: dict[tuple[int, int], int], results: list[int]) -> list[int]:
    """Merge the leftmost pair of lowest rank until none is left; ``results`` holds the new id of each rank."""
    n = len(ids)
    if n < 2:
        return ids
    # One place more at the end, with an id that pairs with nothing, stands for both edges.
    ids, after, before, rank_of = [*ids, -1], list(range(1, n + 1)), list(range(-1, n)), ranks.get
    # A leaf holds rank * n + place, so that the least one is the leftmost of the lowest rank.
    leaves = [rank_of(pair, NO_PAIR) * n + i for i, pair in enumerate(zip(ids, ids[1:]))]
    levels = [leaves]
    while len(levels[-1]) > FAN:
        below = levels[-1]
        levels.append([min(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    top, inner, none = levels[-1], list(zip(levels, levels[1:])), NO_PAIR * n
    while (root := min(top)) < none:
        rank, i = divmod(root, n)
        gone, first = after[i], before[i]
        last = after[i] = after[gone]
        before[last] = i
        ids[i] = merged = results[rank]
        leaves[gone] = none
        leaves[i] = rank_of((merged, ids[last]), NO_PAIR) * n + i
        leaves[first] = rank_of((ids[first], merged), NO_PAIR) * n + first % n
        changed = (first % n, i, gone) if inner else ()
        for below, above in inner:
            changed = {node // FAN for node in changed}
            for node in changed:
                above[node] = min(below[node * FAN : node * FAN + FAN])
    merged, i = [], 0
    while i < n:
        merged.append(ids[i])
        i = after[i]
    return merged


class Encoder(dict):
    """Packed ids of text pieces; short pieces are remembered, as most words return often."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        self.ranks, self.results, self.bytes, self.special, self.tokens = (
            vocabulary[part] for part in ("ranks", "results", "bytes", "special", "tokens"))
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def __missing__(self, piece: str) -> bytes:
        ids = merge_pairs([self.bytes[b] for b in piece.encode()], self.ranks, self.results)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST_REMEMBERED and len(self) < MOST_REMEMBERED:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special tokens in the text get their own ids."""
        packed = []
        for i, part in enumerate(self.split.split(text) if self.split else [text]):
            if i % 2:
                packed.append(struct.pack("<I", self.special[part]))
            else:
                packed.extend(map(self.__getitem__, PIECE.findall(part)))
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit), ``n_tokens`` and ``decoded`` for every row.

    ``decoded`` is the text that the ids give back.  A null text counts as
    empty and has no ids; repeated rows each get their row.  The vocabulary
    has a fixed size and goes to the workers as a broadcast; a worker keeps
    it, and the words it remembers, from task to task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(shared.value)
        encoder = shared.value["encoder"]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_FRAME):
                part = batch.slice(start, ROWS_PER_FRAME)
                ids = [encoder.encode(text) for text in part.column("text").to_pylist()]
                # doc_id stays as it came: in pandas, a null beside it would round large ids
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array([encoder.decode(i) for i in ids], pa.string())], names=["doc_id", "ids", "n_tokens", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select(F.col("doc_id"), text_or_empty().alias("text")).mapInArrow(
        encode, f"doc_id {kind}, ids binary, n_tokens long, decoded string")


# Workers get this module's functions with the job and need not find the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
