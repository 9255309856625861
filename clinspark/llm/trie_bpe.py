"""Byte-level BPE encoding and decoding that encodes shared word prefixes once.

The encoding of a string is fixed by its last token and the encoding of what lies
before that token. So each node of a trie of words needs only its last token: the
one token that ends there and that may follow the last token of the node where it
starts. The distinct words of a batch are visited in sorted order, which is the
depth-first order of their trie; words with a common prefix reuse its nodes.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from clinspark.llm.common import by_size

# The byte-level split pattern of the published vocabulary, with white space as Unicode defines it.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
HELD_WORDS = 250_000
HELD_PAIRS = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """Byte strings by id, pairs of ids in merge order with the id each gives, and special tokens."""

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE file in JSON form; by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        stored = json.load(file)
    symbols = _byte_symbols()
    ids = stored["model"]["vocab"]
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    tokens = {i: bytes(symbols[c] for c in token) for token, i in ids.items() if token not in special}
    return Vocabulary(tokens | {i: t.encode() for t, i in special.items()},
                      [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special)


class Encoder:
    """Encodes and decodes texts; keeps the encodings of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens
        self.special = vocabulary.special
        self.merged = {(a, b): rank for rank, (a, b, _) in enumerate(vocabulary.merges)}
        self.made = {made: (rank, a, b) for rank, (a, b, made) in enumerate(vocabulary.merges)}
        ordinary = set(self.tokens) - set(self.special.values())
        self.ids = {self.tokens[i]: i for i in ordinary}
        self.longest = max(map(len, self.ids))
        self.packed = {i: int(i).to_bytes(4, "little") for i in self.tokens}
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging in order leaves ``left`` and ``right`` side by side as two tokens.

        Merges are undone from the latest to the earliest, at the border only. If the two
        tokens that then meet there could have merged before the merge just undone, the
        border would not have lasted. Of equal merges the one further left comes first.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        a, b, limit, lasts = left, right, len(self.merged), True
        while lasts:
            lasts = self.merged.get((a, b), limit) >= limit
            of_a, of_b = self.made.get(a), self.made.get(b)
            if of_a is None and of_b is None:
                break
            if of_b is None or of_a is not None and of_a[0] > of_b[0]:
                limit, a = of_a[0], of_a[2]
            else:
                limit, b = of_b[0] + 1, of_b[1]
        if len(self.pairs) > HELD_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = lasts
        return lasts

    def learn(self, words: set[str]) -> None:
        """Encode distinct words by a depth-first walk of their trie."""
        ids, may_follow, longest, packed, tokens = self.ids, self._may_follow, self.longest, self.packed, self.tokens
        before, path = b"", []  # path: the last token of each prefix of the word before
        for word, text in sorted((w.encode(), w) for w in words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del path[shared:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(word[start:end])
                    if token is not None and (not start or may_follow(path[start - 1], token)):
                        path.append(token)
                        break
            at, found = len(word), []
            while at:
                found.append(packed[path[at - 1]])
                at -= len(tokens[path[at - 1]])
            found.reverse()
            self.words[text] = b"".join(found)
            before = word

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = [list(self._parts(text)) for text in texts]
        new = set(chain.from_iterable(words for text in parts for words, _ in text)) - self.words.keys()
        if len(self.words) + len(new) > HELD_WORDS:
            self.words.clear()
            new = set(chain.from_iterable(words for text in parts for words, _ in text))
        self.learn(new)
        for text in parts:
            yield b"".join(b"".join(map(self.words.__getitem__, words)) + end for words, end in text)

    def _parts(self, text: str) -> Iterator[tuple[list[str], bytes]]:
        """Words up to each special token, and that token's id."""
        at = 0
        for found in self.split.finditer(text):
            yield WORDS.findall(text[at:found.start()]), self.packed[self.special[found[0]]]
            at = found.end()
        yield WORDS.findall(text[at:] if at else text), b""

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


_latest: list = [None, None]


def _kept_encoder(name: str, vocabulary: Broadcast) -> Encoder:
    """The encoder of this Python worker process, so that words learnt in one task serve the next."""
    if _latest[0] != name:
        _latest[:] = name, Encoder(vocabulary.value)
    return _latest[1]


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, packed ``ids`` and the ``decoded`` text of every row of ``docs``.

    A NULL text counts as empty and has no tokens. A special token's string in a text
    becomes that token. Repeated rows give repeated results; other columns are not
    read; an empty table gives an empty result. Words of a batch are encoded
    once; at most ``HELD_WORDS`` encodings are kept between batches and tasks.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(vocabulary), uuid.uuid4().hex

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _kept_encoder(name, shared)
        for batch in batches:
            for rows in by_size(batch, "text"):
                ids = list(encoder.encode([t or "" for t in rows["text"]]))
                yield pd.DataFrame({"id": rows["id"], "n_tokens": [len(i) // 4 for i in ids], "ids": ids,
                                    "decoded": [encoder.decode(i) for i in ids]})

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(compute, "id bigint, n_tokens bigint, ids binary, decoded string"))
