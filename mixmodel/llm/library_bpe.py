"""Encoding with a byte-level BPE file of the tokenizers library.

The file's vocabulary is read by that library. Where its merges come in the order
of their ids, as is usual for such vocabularies, an id is also the rank of its
merge; tiktoken then gives the same ids for any text several times faster.
"""

from __future__ import annotations

import json
from functools import lru_cache

from mixmodel.llm.chunk_cache import SPLIT_PATTERN


def byte_alphabet() -> dict[int, str]:
    """The visible character that stands for each byte in these vocabularies: the byte's
    own Latin-1 character where that is visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)}


class LibraryEncoder:
    """Ids of whole texts, without special tokens; their strings are ordinary text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        #: The text of each id in the byte alphabet, where a space is "Ġ".
        self.symbols = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        merges = json.loads(tokenizer.to_str())["model"]["merges"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if merged != sorted(merged):
            raise ValueError(f"the merges of {path} are not in the order of their ids")
        byte = {c: b for b, c in byte_alphabet().items()}
        ranks = {bytes(map(byte.__getitem__, symbol)): i for symbol, i in vocabulary.items()}
        self._ids = tiktoken.Encoding(
            path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [self._ids(t, disallowed_special=()).astype("<u4").tobytes() for t in texts]


@lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    """One encoder per worker process, kept from task to task."""
    return LibraryEncoder(path)
