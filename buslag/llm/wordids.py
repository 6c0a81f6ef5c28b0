"""Exact token ids of text, computed once per distinct piece.

A byte-pair tokenizer never merges across the border between a visible character
and a space that starts the next word, so a text can be cut there and each piece
encoded by itself.  Pieces repeat a lot; a bounded cache per Python worker keeps
their ids, and only new pieces reach the ``tokenizers`` library.
"""

from __future__ import annotations

import os
import re
from unicodedata import is_normalized

import numpy as np

CACHE_ENTRIES = 700_000
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
# Byte-level vocabularies spell each byte as one printable character: printable
# Latin-1 characters stand for themselves, the other bytes take code points from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_SPELLING = {b: 256 + k for k, b in enumerate(_OTHERS)}
_ENCODERS: dict[tuple, PieceEncoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for one tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


class PieceEncoder:
    """Token ids of pieces as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lowers = self.tokenizer.normalizer is not None
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= CACHE_ENTRIES:
                self.words.clear()
            found = np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()
            self.words[word] = found
        return found

    def _plain(self, piece: str) -> bytes | None:
        """Ids of letters that one comma or full stop may follow: the usual case, split without the library."""
        mark = piece[-1:] if piece[-1:] in (",", ".") else ""
        letters = piece[:-1] if mark else piece
        if not (letters[1:] if letters[:1] == " " else letters).isalpha():
            return None
        if self.lowers:
            if "Σ" in letters or not is_normalized("NFC", letters):
                return None
            letters = letters.strip().lower()
            if not letters.isalpha():
                return None
        spelled = letters.encode().decode("latin-1").translate(BYTE_SPELLING)
        return self._word(spelled) + (self._word(mark) if mark else b"")

    def _library(self, piece: str) -> bytes:
        if any(s in piece for s in self.specials):
            return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        norm = self.tokenizer.normalizer
        text = norm.normalize_str(piece) if norm else piece
        return b"".join([self._word(w) for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)])

    def piece(self, piece: str) -> bytes:
        """Ids of one piece, special tokens inside it recognised as the library does."""
        found = self.pieces.get(piece)
        if found is None:
            if len(self.pieces) >= CACHE_ENTRIES:
                self.pieces.clear()
            found = self._plain(piece) or self._library(piece)
            if not (piece[-1:].isspace() or piece[1:2].isspace()):
                self.pieces[piece] = found
        return found

    @staticmethod
    def _unsafe(parts: list[str], got: list) -> bool:
        """Whether a piece without stored ids has white space beside a cut; such pieces are never stored."""
        k = -1
        for _ in range(got.count(None)):
            k = got.index(None, k + 1)
            if parts[k] == " " or parts[k][-1:].isspace() or parts[k][1:2].isspace():
                return True
        return False

    def text(self, text: str) -> bytes:
        """Ids of a whole text whose tokenizer keeps white space."""
        parts = text.replace(" ", "\0 ").split("\0") if "\0" not in text else _SAFE_CUT.split(text)
        got = list(map(self.pieces.get, parts))
        if None in got:
            # A cut beside other white space isn't safe: cut again between visible characters only.
            if self._unsafe(parts, got):
                parts = _SAFE_CUT.split(text)
                got = list(map(self.pieces.get, parts))
            k = -1
            for _ in range(got.count(None)):
                k = got.index(None, k + 1)
                got[k] = self.piece(parts[k])
        return b"".join(got)


# White space as Unicode defines it; Python also counts four separator controls.
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")
_CONTROLS = re.compile("[\x1c-\x1f]")


def words_of(text: str) -> list[str]:
    """The text cut at white space, for tokenizers that drop it."""
    return [w for w in _SPACES.split(text) if w] if _CONTROLS.search(text) else text.split()
