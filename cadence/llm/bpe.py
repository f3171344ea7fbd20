"""Byte-pair encoding and decoding with a published vocabulary.

A piece of text starts as single bytes in a doubly linked list. A priority queue holds the ranks of
possible merges; the best is applied first, and entries whose symbols have changed meanwhile are skipped.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cadence.llm.frames import add_columns
from cadence.llm.tokens import BYTE_LETTERS, ByteLevelTexts, tokenizer_file
from cadence.sources.tables import read_table

ID_BITS = 20


class BytePairs:
    """Vocabulary and merge ranks of a byte-level ``tokenizers`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self._ids = {letter: vocabulary[letter] for letter in BYTE_LETTERS.values() if letter in vocabulary}
        # rank and merged id of each pair of ids, in one number each
        self._merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left] << ID_BITS | vocabulary[right]
            self._merges.setdefault(pair, rank << ID_BITS | vocabulary[left + right])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        self._bytes = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, i in {**vocabulary, **special}.items():
            known = all(c in byte_of for c in token)
            self._bytes[i] = bytes(byte_of[c] for c in token) if known else token.encode()
        splitter = Tokenizer.from_file(path).pre_tokenizer
        self._texts = ByteLevelTexts(self.merge, lambda text: [p for p, _ in splitter.pre_tokenize_str(text)], special)
        self.encode = self._texts.encode

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece spelt in byte letters."""
        symbols = [self._ids[letter] for letter in piece]
        merges, count = self._merges, len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        # each entry: rank, then place, then the two symbols it was made for and the merged one
        queue = [(found >> ID_BITS, i, symbols[i], symbols[i + 1], found) for i in range(count - 1)
                 if (found := merges.get(symbols[i] << ID_BITS | symbols[i + 1])) is not None]
        heapify(queue)
        while queue:
            _, i, left, right, found = heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= count or symbols[j] != right:
                continue  # stale
            merged = symbols[i] = found & (1 << ID_BITS) - 1
            symbols[j] = -1
            k = after[i] = after[j]
            if k < count:
                before[k] = i
                if (found := merges.get(merged << ID_BITS | symbols[k])) is not None:
                    heappush(queue, (found >> ID_BITS, i, merged, symbols[k], found))
            h = before[i]
            if h >= 0 and (found := merges.get(symbols[h] << ID_BITS | merged)) is not None:
                heappush(queue, (found >> ID_BITS, h, symbols[h], merged, found))
        return [s for s in symbols if s >= 0]

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of the ids, one after the other; bytes that are no text become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One vocabulary per file and Python process."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Adds ``ids``, the token ids of each whole ``text``; null and empty texts have none.

    Special strings of the vocabulary get their own ids wherever they stand. Repeated rows get the same
    ids; an input column ``ids`` is replaced.
    """
    return add_columns(docs, lambda batch: {"ids": [byte_pairs(path).encode(t.as_py() or "").astype(np.int32)
                                                    for t in batch.column("text")]}, "ids array<int>", keep)


def decode_texts(encoded: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Adds ``decoded``, the text of each row's ``ids``; null ids give an empty text."""
    return add_columns(encoded, lambda batch: {"decoded": [byte_pairs(path).decode(np.array(i.as_py() or [], np.int64))
                                                           for i in batch.column("ids")]}, "decoded string", keep)


def document_tokens(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json", folder)

    def digest(batch):
        pairs = byte_pairs(path)
        counts, ids_digests, text_digests = [], [], []
        for text in batch.column("text"):
            ids = pairs.encode(text.as_py() or "")
            counts.append(len(ids))
            ids_digests.append(hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest())
            text_digests.append(hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
        return {"n_tokens": counts, "ids_sha256": ids_digests, "decoded_sha256": text_digests}

    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return add_columns(docs, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep=["doc_id"])
