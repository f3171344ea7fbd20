"""Token ids against the tokenizers library, and exact round trips of files and packed sequences."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadence.llm import bpe, packing, token_files
from cadence.llm.tokens import library_texts

ODD_TEXTS = ["", " ", "a  b", " a", "b ", "it's IT'S 'll", "x\n\n y\t", "\x1c\x1dq", "a\xa0b", "½ 2³ 10", "İstanbul ß", "中文 字", "👍🏽", "<s> </s><unk>", "<|endoftext|> a", "é"]


def expected_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_give_the_ids_of_the_library(vocabularies, made_up_texts, name):
    path = f"{vocabularies}/{name}"
    texts = ODD_TEXTS + [t for _, t in made_up_texts if t]
    assert [library_texts(path).encode(t).tolist() for t in texts] == expected_ids(path, texts)


def test_own_merges_and_decoding(vocabularies, documents, made_up_texts):
    path = f"{vocabularies}/byte_bpe_50k.json"
    texts = ODD_TEXTS + [t for _, t in made_up_texts if t]
    assert [bpe.byte_pairs(path).encode(t).tolist() for t in texts] == expected_ids(path, texts)
    assert all(bpe.byte_pairs(path).decode(bpe.byte_pairs(path).encode(t)) == t for t in texts)
    back = bpe.decode_texts(bpe.encode_texts(documents, path), path, keep=["doc_id"])
    assert {r["doc_id"]: r["decoded"] for r in back.collect()} == {i: t or "" for i, t in made_up_texts}


def test_numbers_of_all_lengths_come_back():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 3], np.uint32)
    for count in range(len(numbers) + 1):
        assert token_files.unpack_numbers(*token_files.pack_numbers(numbers[:count]), count).tolist() == numbers[:count].tolist()


def test_token_files_hold_every_document_in_order(spark, vocabularies, documents, made_up_texts, tmp_path):
    path = f"{vocabularies}/word_bpe_49k.json"
    token_files.write_token_files(documents, path, str(tmp_path / "files"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    texts = sorted(made_up_texts)
    assert [r["doc_id"] for r in rows] == [i for i, _ in texts]
    ids = [[*i, 2] for i in expected_ids(path, [t for _, t in texts])]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == ids
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()


def test_packed_sequences_hold_every_piece_once(vocabularies, documents, made_up_texts):
    path = f"{vocabularies}/byte_bpe_50k.json"
    rows = packing.pack_texts(documents, path, capacity=256).collect()
    documents_found, sequences = {}, {}
    for r in rows:
        documents_found.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for (name, _), ids in zip(made_up_texts, expected_ids(path, [t for _, t in made_up_texts])):
        ids, at = np.array([*ids, 2], "<u4"), 0
        for number, r in enumerate(sorted(documents_found[name], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (number, at)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1].tolist()] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * packing.fewest(np.array([r["length"] for r in rows]), 256) + 1


@pytest.mark.parametrize("most", [{}, {"block_pieces": 100}])
def test_pieces_stored_by_length_share_sequences(spark, most):
    lengths = spark.range(0, 800, 1, 4).selectExpr("id AS doc_id", "IF(id < 400, 600L, 400L) AS length")
    rows = packing.pack_pieces(lengths, 1024, **most).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sorted(r["doc_id"] for r in rows) == list(range(800))
    assert all(sorted(s)[0][0] == 0 and sum(n for _, n in s) <= 1024 for s in sequences.values())
    assert len(sequences) <= 404


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 100, 500).tolist()
    one = packing.best_fit(sizes, 100, list(range(500)))
    other = packing.best_fit(sizes, 100, sorted(range(500), key=lambda i: -sizes[i]))
    child = packing.cross(one, other, sizes, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(500))
    assert max(sum(sizes[i] for i in b) for b in child) <= 100


def test_no_rows(spark, vocabularies, no_documents, tmp_path):
    assert packing.pack_texts(no_documents, f"{vocabularies}/byte_bpe_50k.json").count() == 0
    token_files.write_token_files(no_documents, f"{vocabularies}/word_bpe_49k.json", str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
