"""Byte-pair encoding of whole texts by forced boundaries, and decoding.

Merges only ever build vocabulary tokens.  So where two neighbouring bytes occur
side by side in no token, every encoding has a boundary: a certain cut.  Texts are
cut there, each distinct fragment is encoded once, and the fragments' ids are
put together again.

Of the certain cuts those before white space are used.  There the rule that
splits texts into words before merging also sees the same on either side, whether
the text goes on or not.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How byte-level tokenizers split texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose fragments are encoded together.
PIECE = 8_000_000


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write bytes as letters: printable ones as themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ForcedBoundaryEncoder:
    """Encodes and decodes with the vocabulary of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_of_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.fragments = tiktoken.Encoding("fragments", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.parts = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        by_id = {i: token for token, i in ranks.items()} | {i: text.encode() for text, i in self.special.items()}
        self.tokens = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
        self.cuts = np.zeros(65536, bool)
        for space in b" \t\n\r\x0b\x0c":
            self.cuts[np.arange(256) * 256 + space] = True
        for token in ranks:
            for left, right in zip(token, token[1:]):
                self.cuts[left * 256 + right] = False

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; names of special tokens in a text are those tokens."""
        piece: list[str] = []
        size = 0
        for text in texts:
            piece.append(text)
            size += len(text)
            if size > PIECE:
                yield from self._encode_piece(piece)
                piece, size = [], 0
        yield from self._encode_piece(piece)

    def _encode_piece(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = [self.parts.split(t) if self.parts and self.parts.search(t) else [t] for t in texts]
        spans = [s.encode() for s in chain.from_iterable(split)]
        data = np.frombuffer(b"".join(spans), np.uint8)
        if not len(data):
            yield from (np.empty(0, np.uint32) for _ in texts)
            return
        ends = np.cumsum([len(s) for s in spans])
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = self.cuts[data[:-1].astype(np.uint16) * 256 + data[1:]]
        starts[0] = starts[ends] = True
        offsets = np.flatnonzero(starts).astype(np.int32)
        all_fragments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = all_fragments.dictionary_encode()
        special = {name.encode(): [i] for name, i in self.special.items()}
        ids = [special.get(f) or self.fragments.encode_ordinary(f.decode()) for f in coded.dictionary.to_pylist()]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum()))
        first = np.cumsum(counts) - counts
        which = coded.indices.to_numpy()
        fragment_at = np.searchsorted(offsets, np.concatenate([[0], ends]))
        at = 0
        for parts in split:
            own = which[fragment_at[at] : fragment_at[at + len(parts)]]
            at += len(parts)
            n = counts[own]
            yield flat[np.repeat(first[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens by name; bytes that are no UTF-8 become U+FFFD."""
        if not len(ids):
            return ""
        joined = self.tokens.take(pa.array(ids))
        offsets = np.frombuffer(joined.buffers()[1], np.int32)
        return joined.buffers()[2][int(offsets[0]) : int(offsets[len(ids)])].to_pybytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(path: str) -> ForcedBoundaryEncoder:
    return ForcedBoundaryEncoder(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(docs: DataFrame, vocabulary: str | None = None, decode: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every row, and ``decoded`` with ``decode``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.  A null
    text is encoded as an empty one, which has no tokens.  Repeated rows are encoded one by
    one; columns other than ``doc_id`` and ``text`` are not looked at.
    """
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(path)
        for batch in batches:
            for k in range(0, len(batch), 1000):
                some = batch.iloc[k : k + 1000]
                ids = list(own.encode([t or "" for t in some["text"]]))
                out = pd.DataFrame({"doc_id": some["doc_id"].array, "n_tokens": [len(i) for i in ids], "ids": [i.astype("<u4").tobytes() for i in ids]})
                yield out.assign(decoded=[own.decode(i) for i in ids]) if decode else out

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_tokens long, ids binary" + ", decoded string" * decode)


def decoded(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ids in the form of ``encoded``; null ids give an empty text."""
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(path)
        for batch in batches:
            texts = [own.decode(np.frombuffer(i or b"", "<u4")) for i in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "text": texts})

    return tokens.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")
