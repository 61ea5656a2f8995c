"""Encoding whole texts piece by piece, with a bounded memory of pieces seen."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

# Unicode white space, as the \s of the split pattern means it.
SPACE = r"\t-\r \x85\xa0  -     　"

# A piece is a word with the one space before it, or a run of white space.  The
# split pattern never joins two pieces, so each can be encoded on its own.
_PIECE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

MOST_PIECES = 500_000
LONGEST_PIECE = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file, by default in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts with ``encode``, which turns new pieces into their ids as
    little-endian 32-bit integers.  Frequent pieces are encoded once."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._encode = encode
        self._seen: dict[str, bytes] = {}

    def texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        for text in texts:
            pieces = _PIECE.findall(text or "")
            seen = self._seen
            try:
                yield b"".join([seen[p] for p in pieces])
                continue
            except KeyError:
                pass
            new = list({p for p in pieces if p not in seen})
            made = dict(zip(new, self._encode(new), strict=True))
            yield b"".join([seen.get(p) or made[p] for p in pieces])
            if len(seen) + len(made) > MOST_PIECES:
                seen.clear()
            if len(made) <= MOST_PIECES:
                seen.update((p, ids) for p, ids in made.items() if len(p) <= LONGEST_PIECE)
