"""Byte-pair encoding and decoding with a public byte-level vocabulary.

A word starts as a doubly linked list of byte symbols. A priority queue holds
the merge rank of every neighbouring pair; the lowest rank is merged first,
and entries whose pair has since changed are skipped. That is O(n log n) in
the length of a word, so a text without a single space is no problem.
Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How the byte-level vocabulary splits a text before merging.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary file:
    printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on, in byte order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Tokenizer:
    """Encodes and decodes single texts; ``spec`` is the parsed vocabulary file."""

    #: Pieces of text remembered with their ids; the memory is emptied beyond that.
    REMEMBERED = 700_000

    def __init__(self, spec: dict):
        vocabulary, symbols = spec["model"]["vocab"], byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.first = [vocabulary[s] for s in symbols]
        #: Left id and right id to merge rank and merged id, each pair as one integer.
        self.merges = {
            vocabulary[left] << 32 | vocabulary[right]: rank << 32 | vocabulary[left + right]
            for rank, (left, right) in enumerate(spec["model"]["merges"])
        }
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: bytes(byte_of[c] for c in s) for s, i in vocabulary.items()}
        strings |= {i: s.encode() for s, i in self.special.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.split = regex.compile(SPLIT)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.apart = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        ids, n, rank = [self.first[b] for b in word], len(word), self.merges.get
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry is the pair's rank and merged id with the place of its left symbol below.
        queue = [
            found << 32 | i
            for i in range(n - 1)
            if (found := rank(ids[i] << 32 | ids[i + 1])) is not None
        ]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i, found = entry & 0xFFFFFFFF, entry >> 32
            j = right[i]
            if ids[i] < 0 or j >= n or rank(ids[i] << 32 | ids[j]) != found:
                continue  # stale: one of the two was merged meanwhile
            ids[i], ids[j] = found & 0xFFFFFFFF, -1
            j = right[i] = right[j]
            if j < n:
                left[j] = i
                if (found := rank(ids[i] << 32 | ids[j])) is not None:
                    heapq.heappush(queue, found << 32 | i)
            j = left[i]
            if j >= 0 and (found := rank(ids[j] << 32 | ids[i])) is not None:
                heapq.heappush(queue, found << 32 | j)
        return [x for x in ids if x >= 0]

    def _remember(self, piece: str, packed: bytes) -> bytes:
        if len(piece) <= 50:
            if len(self.known) >= self.REMEMBERED:
                self.known.clear()
            self.known[piece] = packed
        return packed

    def _word(self, word: str) -> bytes:
        ids = self.merge(word.encode())
        return self._remember(word, np.array(ids, np.int32).tobytes())

    def _piece(self, piece: str) -> bytes:
        """Packed ids of a piece of text that ends where a word ends."""
        words = self.split.findall(piece)
        if len(words) == 1:
            return self._word(piece)
        known = self.known.get
        return self._remember(piece, b"".join([known(w) or self._word(w) for w in words]))

    def _plain(self, text: str) -> list[bytes]:
        """Packed ids of a text without special tokens, piece by piece.

        A single space between two other characters always starts a word, so
        the text falls into pieces there, most of which were met before.
        """
        if not text:
            return []
        pieces = text.split(" ")
        if "" in pieces:
            return [self._piece(text)]
        known = self.known.get
        pieces[1:] = [" " + p for p in pieces[1:]]
        return [known(p) or self._piece(p) for p in pieces]

    def encode(self, text: str) -> np.ndarray:
        """Token ids. A special token's string in the text becomes that token."""
        parts, at = [], 0
        for found in self.apart.finditer(text) if self.special else ():
            parts += self._plain(text[at : found.start()])
            parts.append(np.int32(self.special[found[0]]).tobytes())
            at = found.end()
        parts += self._plain(text[at:])
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode(errors="replace")


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The documents with ``token_ids`` (array of int) and ``decoded`` (the
    text those ids stand for).

    ``vocabulary`` is the path of a byte-level BPE file as the tokenizers
    library writes it, read once on the driver. NULL text is empty and gives
    no ids. Columns named ``token_ids`` or ``decoded`` are replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = documents.sparkSession.sparkContext.broadcast(json.load(file))
    own = documents.drop("token_ids", "decoded")
    names = [*own.columns, "token_ids", "decoded"]
    place = names.index("text")
    schema = T.StructType(
        [*own.schema.fields]
        + [T.StructField("token_ids", T.ArrayType(T.IntegerType()))]
        + [T.StructField("decoded", T.StringType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(spec.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = [tokenizer.encode(t.as_py() or "") for t in batch.column(place)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                decoded = pa.array([tokenizer.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, decoded], names)

    return own.mapInArrow(run, schema)


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
