"""Encode texts chunk by chunk with a cache, for byte-level BPE vocabularies.

The split pattern of these vocabularies never joins a word to the one before a
space, so a text may be cut before every space that a visible character
follows. Most chunks (a word with its punctuation) come up again and again:
each is encoded once and its ids are joined to those of its text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: How the vocabularies split a text before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

_SPACE_RUN = re.compile(r" \s")
_CUTS = re.compile(r"(?= \S)")


class ChunkCache:
    """Joins the ids of a text's chunks, encoding each unknown piece once.

    ``encode_pieces`` gets a list of distinct pieces, as the split pattern gives
    them, and returns the ids of each as little-endian unsigned 32-bit integers.
    The cache starts anew when it holds more than ``limit`` chunks or characters
    times 16, so memory stays bounded however many different words a corpus has.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]],
                 limit: int = 900_000):
        import regex

        self._split = regex.compile(SPLIT_PATTERN).findall
        self._encode_pieces = encode_pieces
        self._limit = limit
        self._spaced: dict[str, bytes] = {}  # chunks after a space, kept without it
        self._chars = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        parts = []
        for text in texts:
            if _SPACE_RUN.search(text):
                head, *rest = _CUTS.split(text)
                parts.append([head, *[c[1:] for c in rest]])
            else:
                parts.append(text.split(" "))
        heads = self._encode_chunks([p[0] for p in parts])
        for p in parts:
            del p[0]
        if len(self._spaced) > self._limit or self._chars > 16 * self._limit:
            self._spaced, self._chars = {}, 0
        unknown = list(set().union(*parts).difference(self._spaced))
        if unknown:
            self._spaced.update(zip(unknown, self._encode_chunks([" " + c for c in unknown])))
            self._chars += sum(map(len, unknown))
        ids = self._spaced.__getitem__
        return [head + b"".join(map(ids, p)) for head, p in zip(heads, parts)]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        split = self._split
        mixed = {c: split(c) for c in chunks if not c.removeprefix(" ").isalpha()}
        pieces = list(set(chunks).difference(mixed).union(*mixed.values()))
        ids = dict(zip(pieces, self._encode_pieces(pieces)))
        ids.update([(c, b"".join([ids[p] for p in own])) for c, own in mixed.items()])
        return [ids[c] for c in chunks]


def bounded_slices(texts: list[str], chars: int = 4_000_000):
    """Start and end of runs of texts with about ``chars`` characters in all."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
