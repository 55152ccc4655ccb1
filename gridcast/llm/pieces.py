"""Token ids of whole texts from the ids of their distinct pieces."""

from __future__ import annotations

import re
import struct
from collections import Counter
from functools import lru_cache
from operator import mul

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# A byte-level BPE never merges across a single space between two visible
# characters, so a text may be cut there and each piece encoded on its own.
# The class is wider than the tokenizer's own white space, which only leaves
# some cuts out.
_CUT = re.compile(r"(?<=[^\s᠎﻿])(?= [^\s᠎﻿])")
_WIDE_GAP = re.compile(r"[\s᠎﻿] | [\s᠎﻿]")

# Distinct pieces a Python worker remembers before it starts afresh (about
# 250 bytes each); it bounds memory and has no effect on results.
MAX_PIECES = 1_000_000


def split_pieces(text: str) -> list[str]:
    """Pieces of ``text`` that the tokenizer encodes independently; joined they are the text."""
    if "\0" in text or _WIDE_GAP.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


# The split of byte-level BPE, on characters whose classes every Unicode version agrees on.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"[\n !-~{LATIN}]*")
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+")


def count_pre_tokens(text: str) -> Counter[str]:
    """How often ``text`` has each pre-token; a piece of unusual characters counts as one."""
    found = Counter(split_pieces(text))
    for piece in [p for p in found if not p.lstrip(" ").isalpha()]:
        if "<|" not in piece and _PLAIN.fullmatch(piece):
            n = found.pop(piece)
            for part in _PARTS.findall(piece):
                found[part] += n
    return found


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: visible Latin-1 stays, the rest follows 255."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)}


class _Pieces(dict):
    """What is known of each piece, worked out when it is first asked for."""

    def __init__(self, encode, value):
        super().__init__()
        self.encode, self.value = encode, value

    def __missing__(self, piece: str):
        if len(self) >= MAX_PIECES:
            self.clear()
        self[piece] = found = self.value(self.encode(piece))
        return found


class PieceEncoder:
    """Encodes each distinct piece once and looks it up from then on."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._letters = byte_letters()
        direct = self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel)
        encode = self._encode_direct if direct else self._encode
        self._ids = _Pieces(encode, lambda ids: struct.pack(f"<{len(ids)}I", *ids))
        self._counts = _Pieces(encode, len)

    def _encode(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _encode_direct(self, piece: str) -> list[int]:
        """As ``_encode``, without its work around the model, for pieces of plain characters."""
        if "<|" in piece or not _PLAIN.fullmatch(piece):
            return self._encode(piece)
        model, letters = self.tokenizer.model, self._letters
        return [token.id for part in _PARTS.findall(piece)
                for token in model.tokenize(part.encode().decode("latin-1").translate(letters))]

    def count(self, frequencies: dict[str, int]) -> int:
        """Tokens of a document given how often it has each piece."""
        return sum(map(mul, frequencies.values(), map(self._counts.__getitem__, frequencies)))

    def encode(self, text: str) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._ids.__getitem__, split_pieces(text)))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per tokenizer file and Python worker."""
    return PieceEncoder(path)
