"""Tokenizing whole texts by parts: each distinct piece, or stretch between spaces, is encoded once and remembered."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

from cadence.llm.frames import FORGET

#: White space as Unicode has it; Python's own ``\s`` also takes the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A space amid or at the end of a longer stretch of white space isn't a safe place to cut.
UNSAFE_CUT = re.compile(rf"[{SPACE}] (?:[{SPACE}]|\Z)")
STRETCH = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
SEPARATOR = re.compile("[\x1c-\x1f]")
#: Letters, digits and signs for which the split into pieces below equals the tokenizers' own.
PLAIN = re.compile(r"[\t-\r !-~À-ÖØ-öø-ɏ]*")
PLAIN_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
SHORT_FORMS = "'s|'t|'re|'ve|'m|'ll|'d"
PLAIN_PIECE = re.compile(rf" ?[{PLAIN_LETTER}]+| ?[0-9]+|{SHORT_FORMS}| ?[^\s{PLAIN_LETTER}0-9]+|\s+(?!\S)|\s+")
PLAIN_WORD_PIECE = re.compile(rf"[{PLAIN_LETTER}]+|[0-9]|{SHORT_FORMS}|[^\s{PLAIN_LETTER}0-9]+")
#: Pieces that a task remembers, about 200 bytes apiece.
MOST_PIECES = 750_000
#: Characters of a text from which on its pieces aren't listed all at once.
LONG_TEXT = 1_000_000


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for
    themselves, the others for code points from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = byte_letters()


def byte_level(piece: str) -> str:
    return piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(BYTE_LETTERS)


def pieces_of(pattern: re.Pattern[str], text: str) -> Iterable[str]:
    return pattern.findall(text) if len(text) < LONG_TEXT else (found[0] for found in pattern.finditer(text))


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Remembered(dict):
    """Encodings by text, made when first asked for. Starts anew when full; long keys aren't kept."""

    def __init__(self, encode: Callable[[str], bytes], most: int = 200_000, longest: int = 60):
        super().__init__()
        self.encode, self.most, self.longest = encode, most, longest
        FORGET.append(self.clear)

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[text] = ids
        return ids


class ByteLevelTexts:
    """Encodes texts for a byte-level vocabulary, in which a space belongs to the word after it.

    ``encode_piece`` gives the ids of one piece, spelt in byte letters; ``split`` cuts text into such
    pieces where PLAIN doesn't hold; ``special`` maps strings to ids of their own.
    """

    def __init__(self, encode_piece: Callable[[str], list[int]], split: Callable[[str], list[str]], special: dict[str, int]):
        self._piece, self._split = encode_piece, split
        self._pieces = Remembered(lambda piece: packed(encode_piece(byte_level(piece))), MOST_PIECES)
        self._words = Remembered(self._stretch)
        self._spaced = Remembered(lambda word: self._stretch(" " + word))
        self._special = special
        self._any_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def _stretch(self, text: str) -> bytes:
        if PLAIN.fullmatch(text):
            return b"".join(map(self._pieces.__getitem__, PLAIN_PIECE.findall(text)))
        return b"".join(packed(self._piece(p)) for p in self._split(text))

    def _encode(self, text: str) -> bytes:
        if PLAIN.fullmatch(text):
            return b"".join(map(self._pieces.__getitem__, pieces_of(PLAIN_PIECE, text)))
        if UNSAFE_CUT.search(text):
            return b"".join(map(self._words.__getitem__, STRETCH.findall(text)))
        first, *rest = text.split(" ")
        return self._words[first] + b"".join(map(self._spaced.__getitem__, rest))

    def encode(self, text: str) -> np.ndarray:
        if not self._any_special or not any(s in text for s in self._special):
            return np.frombuffer(self._encode(text), "<u4")
        parts = [np.array([self._special[p]], "<u4").tobytes() if p in self._special else self._encode(p)
                 for p in self._any_special.split(text)]
        return np.frombuffer(b"".join(parts), "<u4")


class LowerCaseWords:
    """Encodes texts with a vocabulary of lower-case words, to which white space means nothing."""

    def __init__(self, tokenizer):
        self._tokenizer, model = tokenizer, tokenizer.model
        self._special = list(json.loads(tokenizer.to_str())["added_tokens"])
        self._pieces = Remembered(lambda piece: packed([t.id for t in model.tokenize(byte_level(piece))]), MOST_PIECES)
        self._words = Remembered(self._word)

    def _word(self, word: str) -> bytes:
        if PLAIN.fullmatch(word):
            return b"".join(map(self._pieces.__getitem__, PLAIN_WORD_PIECE.findall(word.lower())))
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        if SEPARATOR.search(text) or any(t["content"] in text for t in self._special):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        if PLAIN.fullmatch(text):
            return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces_of(PLAIN_WORD_PIECE, text.lower()))), "<u4")
        return np.frombuffer(b"".join(map(self._words.__getitem__, text.split())), "<u4")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def library_texts(path: str) -> ByteLevelTexts | LowerCaseWords:
    """The encoder of a ``tokenizers`` file, one per Python process; gives the ids of its ``encode`` with
    ``add_special_tokens=False``, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.normalizer is not None:
        return LowerCaseWords(tokenizer)
    special, model = {t["content"]: t["id"] for t in json.loads(tokenizer.to_str())["added_tokens"]}, tokenizer.model
    return ByteLevelTexts(lambda piece: [t.id for t in model.tokenize(piece)],
                          lambda text: [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)], special)
