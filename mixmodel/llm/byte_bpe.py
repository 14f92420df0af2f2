"""Byte-level BPE encoding and decoding by merge ranks.

A piece of text starts as single bytes. A segment tree over its byte positions
holds the rank of the pair that starts at each live part; the root is the
leftmost pair of lowest rank. Merging that pair changes three leaves (the
merged part, the part it swallowed and the live neighbour before it), each an
update along one path to the root. NumPy runs this for all pieces of about the
same length at once, one merge of every unfinished piece per step.

Texts are split by the vocabulary's pattern first, and no special tokens are
used. Defined results: a null text is encoded as an empty one (no ids).
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mixmodel.llm.chunk_cache import ChunkCache, bounded_slices
from mixmodel.session import ship_package

_NONE = np.int64(2**62)
_SHIFT = 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token and rank per line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # The rank of a pair is that of its joined bytes, however they are divided.
        pairs = sorted(
            ((ranks[token[:k]] << _SHIFT) | ranks[token[k:]], rank)
            for token, rank in ranks.items() for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks)
        self._pair_keys = np.array([p[0] for p in pairs] + [_NONE], dtype=np.int64)
        self._pair_ranks = np.array([p[1] for p in pairs] + [0], dtype=np.int64)
        self.encode = ChunkCache(self._encode_pieces).encode

    def decode(self, texts: list[bytes]) -> pa.Array:
        """The bytes that each text's little-endian unsigned 32-bit ids stand for."""
        ids = np.frombuffer(b"".join(texts), dtype="<u4")
        tokens = self._tokens.take(pa.array(ids))  # their bytes lie one after another
        ends = np.cumsum([0, *[len(t) // 4 for t in texts]])
        offsets = np.frombuffer(tokens.buffers()[1], dtype=np.int32)[ends]
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(offsets), tokens.buffers()[2]])

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        raw = [p.encode() for p in pieces]
        ranks = list(map(self._ranks.get, raw))
        ids = [b"" if r is None else r.to_bytes(4, "little") for r in ranks]
        levels: dict[int, list[int]] = {}
        for i, rank in enumerate(ranks):
            if rank is None:
                levels.setdefault((len(raw[i]) - 1).bit_length(), []).append(i)
        for level, same in levels.items():
            step = max(1, 2**21 >> level)  # at most about two million leaves at a time
            for k in range(0, len(same), step):
                part = same[k:k + step]
                for i, own in zip(part, self._merge([raw[i] for i in part], 1 << level)):
                    ids[i] = own
        return ids

    def _pair_values(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Leaf values: the pair's rank above its position, or none."""
        key = (left << _SHIFT) | right
        k = np.searchsorted(self._pair_keys, key)
        return np.where(self._pair_keys[k] == key, (self._pair_ranks[k] << _SHIFT) | at, _NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` (a power of two) bytes."""
        n = len(pieces)
        length = np.array([len(p) for p in pieces])
        data = np.zeros((n, width + 1), dtype=np.int64)
        real = np.arange(width) < length[:, None]
        data[:, :width][real] = self._byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        at = np.arange(width)
        tree = np.full((n, 2 * width), _NONE)
        tree[:, width:] = np.where(
            at + 1 < length[:, None], self._pair_values(data[:, :-1], data[:, 1:], at), _NONE)
        for k in range(width.bit_length() - 1, 0, -1):
            lo, hi = 1 << (k - 1), 1 << k
            tree[:, lo:hi] = np.minimum(tree[:, hi:2 * hi:2], tree[:, hi + 1:2 * hi:2])
        # Live parts are a list linked by position; position ``width`` is past the end.
        after = np.minimum(np.tile(np.arange(1, width + 2), (n, 1)), length[:, None])
        before = np.tile(np.arange(-1, width), (n, 1))
        live = np.zeros((n, width + 1), dtype=bool)
        live[:, :width] = real
        rows = np.arange(n)
        flat = tree.reshape(-1)
        while True:
            best = tree[rows, 1]
            rows, best = rows[best < _NONE], best[best < _NONE]
            if not len(rows):
                break
            pos, rank = best & ((1 << _SHIFT) - 1), best >> _SHIFT
            gone = after[rows, pos]
            follow = after[rows, gone]
            data[rows, pos] = rank
            after[rows, pos] = follow
            live[rows, gone] = False
            ends = follow >= length[rows]
            before[rows, np.where(ends, width, follow)] = pos
            own = np.where(ends, _NONE, self._pair_values(rank, data[rows, follow], pos))
            prev = before[rows, pos]
            front = np.where(prev < 0, _NONE, self._pair_values(data[rows, prev], rank, prev))
            base = rows * (2 * width)
            self._set_leaf(flat, base, width + gone, np.full(len(rows), _NONE))
            self._set_leaf(flat, base, width + pos, own)
            has = prev >= 0
            self._set_leaf(flat, base[has], width + prev[has], front[has])
        ids = data[live].astype("<u4").tobytes()
        ends = (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    @staticmethod
    def _set_leaf(flat: np.ndarray, base: np.ndarray, node: np.ndarray, value: np.ndarray) -> None:
        flat[base + node] = value
        while len(node) and node[0] > 1:  # all leaves lie at the same depth
            value = np.minimum(value, flat[base + (node ^ 1)])
            node = node >> 1
            flat[base + node] = value


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per worker process, kept from task to task with its cache."""
    return ByteBpe(read_ranks(path))


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per row: its id, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``,
    the bytes that these ids decode to. Repeated rows give repeated results."""
    ship_package(docs.sparkSession)

    def run(batches):
        bpe = byte_bpe(rank_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in bounded_slices(texts):
                ids = bpe.encode(texts[a:b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(ids, pa.binary()),
                     bpe.decode(ids)],
                    names=[id_col, "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, ids binary, decoded binary")
