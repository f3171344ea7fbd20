"""Padding-free sequences: every id once, equal lengths together, none across documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadence.llm import decomposition as dc


def test_lengths_are_powers_of_two():
    for count in range(1, 300):
        lengths = dc.binary_lengths(count, 64)
        assert sum(lengths) == count and lengths == sorted(lengths, reverse=True)
        assert len(set(lengths) - {64}) == len([n for n in lengths if n < 64]) and all(n & (n - 1) == 0 and n <= 64 for n in lengths)


def test_pieces_hold_every_id_once(spark, vocabularies, documents, made_up_texts):
    path = f"{vocabularies}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rows = dc.bucket_sequences(dc.cut_texts(documents.union(documents.where("doc_id = 3")), path, longest=256), batch_tokens=1024).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows) and all(r["offset"] == 0 for r in rows)
    pieces, batches = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        batches[r["batch"]].append(r["length"])
    for i, text in made_up_texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        found = {r["start"]: np.frombuffer(r["ids"], "<u4").tolist() for r in pieces[i]}
        assert [n for start in sorted(found) for n in found[start]] == ids
        assert all(r["length"] * 4 == len(r["ids"]) and r["doc_tokens"] == len(ids) for r in pieces[i])
    # the repeated row is cut once more
    assert sum(r["length"] for r in pieces[3]) == 2 * pieces[3][0]["doc_tokens"]
    assert all(len(set(lengths)) == 1 and sum(lengths) <= 1024 for lengths in batches.values())
    short = [lengths[0] for lengths in batches.values() if sum(lengths) < 1024]
    assert len(short) == len(set(short))


def test_no_documents_and_a_wrong_length(vocabularies, no_documents):
    path = f"{vocabularies}/byte_bpe_50k.json"
    assert dc.bucket_sequences(dc.cut_texts(no_documents, path)).collect() == []
    with pytest.raises(ValueError):
        dc.cut_texts(no_documents, path, longest=1000)
