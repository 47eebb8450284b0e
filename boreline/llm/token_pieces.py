"""Tokenizing text piece by piece, with the pieces' codes kept between tasks."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer

# Distinct pieces one Python worker remembers, about 100 MB.  Common pieces turn up early; once the
# cache is full, the rest are encoded each time.  Pieces put together from others may fill a part only.
CACHE_PIECES = 500_000
CACHE_COMPOSED = 100_000
SENTENCE_MARKS = ".,;:!?"
# Python splits at these four control characters, the tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"

_caches: dict[tuple, dict] = {}


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> tuple[str, str]:
    """The file's text and a short digest that names its cache on the workers."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    return text, hashlib.sha256(text.encode()).hexdigest()[:16]


def worker_cache(kind, digest: str, *args):
    """The worker's ``kind(*args)``, built on first use and kept for later tasks."""
    key = (kind, digest)
    if key not in _caches:
        _caches[key] = kind(*args)
    return _caches[key]


def split_mark(piece: str) -> tuple[str, str]:
    """Cut the sentence marks off a word, or nothing where a letter does not precede them.

    Both tokenizers part letters from such marks before they merge anything,
    so the codes of the halves add up to those of the piece.
    """
    word = piece.rstrip(SENTENCE_MARKS)
    return (word, piece[len(word):]) if word[-1:].isalpha() else (piece, "")


def ends_in_letter(word: str) -> bool:
    """Whether a word still ends in a letter once lower-cased; a capital dotted I leaves a combining dot."""
    return word.isascii() or unicodedata.normalize("NFC", word.lower())[-1:].isalpha()


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = itertools.count(256)
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class PieceLengths(dict):
    """Token counts of pieces between white space, for tokenizers that drop white space.

    Starts from the lengths of frequent pieces; others are encoded on first use.
    """

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, piece: str) -> int:
        word, mark = split_mark(piece)
        if mark and ends_in_letter(word):
            n = self[word] + self[mark]
        elif piece.isascii() and piece.isalpha() and not piece.islower():
            n = self[piece.lower()]
        else:
            n = self.encoded(piece)
        if len(self) < CACHE_PIECES:
            self[piece] = n
        return n

    def of_text(self, text: str) -> int:
        if any(c in text for c in SEPARATORS):
            return self.encoded(text)
        return sum(map(self.__getitem__, text.split()))


class PieceCodes(dict):
    """Ids, as little-endian 32-bit integers, of pieces that follow a space.

    For byte-level tokenizers, where a space before a visible character always
    begins a new token, and so does a single line feed between visible
    characters and what follows it.  With ``plain`` the strings of special
    tokens are ordinary text.
    """

    PIECE_START = re.compile(r" (?=\S)")
    OTHER_SPACE = re.compile(r" (?!\S)")
    # Letters that every Unicode version knows as such: a run of them is one pre-token.
    LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
    LINES = re.compile(r"(?<=\S)\n(?=\S)")

    def __init__(self, tokenizer_json: str, plain: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain
        self.marks: dict[str, bytes] = {}
        self.characters = byte_characters()

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        """Codes of letters with or without a space before them: only merges are left to do."""
        if not word.isascii():
            word = "".join(map(self.characters.__getitem__, word.encode()))
        return np.array([t.id for t in self.tokenizer.model.tokenize(word.replace(" ", self.characters[32]))], "<u4").tobytes()

    def mark(self, mark: str) -> bytes:
        if mark not in self.marks:
            self.marks[mark] = self.encoded(mark)
        return self.marks[mark]

    def __missing__(self, piece: str) -> bytes:
        """``piece`` follows a space, or begins with the line feed that it follows."""
        after_line = piece[0] == "\n"
        word, mark = split_mark(piece)
        lines = self.LINES.split(piece) if "\n" in piece[1:] else ()
        if len(lines) > 1:
            codes = self[lines[0]] + b"".join([self["\n" + line] for line in lines[1:]])
        elif mark:
            codes = self[word] + self.mark(mark)
        else:
            if self.LETTERS.fullmatch(piece, after_line):
                codes = self.mark("\n") + self.word(piece[1:]) if after_line else self.word(" " + piece)
            else:
                codes = self.encoded(piece if after_line else " " + piece)
            if len(self) < CACHE_PIECES:
                self[piece] = codes
            return codes
        if len(self) < CACHE_COMPOSED:
            self[piece] = codes
        return codes

    def of_text(self, text: str) -> bytes:
        first, *rest = self.PIECE_START.split(text) if self.OTHER_SPACE.search(text) else text.split(" ")
        return (self.encoded(first) if first else b"") + b"".join(map(self.__getitem__, rest))
