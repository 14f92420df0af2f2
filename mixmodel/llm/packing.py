"""Packing documents into fixed-length training sequences in their order.

A dynamic program chooses where the token stream of a partition is cut. A cut
costs nothing at a document's end, a little at a sentence's end and more inside
a sentence; a sequence costs one for each token of padding up to its full
length. Because padding grows linearly, the best previous cut within reach comes
from a monotone queue.

Defined results: a null text is encoded as an empty one, so it holds just its
end token; repeated rows are packed one by one; an empty table gives no pieces.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mixmodel.llm.chunk_cache import bounded_slices
from mixmodel.llm.library_bpe import library_encoder
from mixmodel.session import ship_package

SENTENCE_CUT, INNER_CUT = 1, 6
#: Inside sentences a cut may fall at every so many tokens.
INNER_STEP = 16


def choose_cuts(position: np.ndarray, penalty: np.ndarray, size: int) -> list[int]:
    """The cheapest ascending cuts, as indexes of ``position``; its first (0) and last always cut.

    Neighbouring positions are at most ``size`` apart.
    """
    where, fee = position.tolist(), penalty.tolist()
    cost, back = [0] * len(where), [0] * len(where)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # cost plus position, ascending, and index
    for j in range(1, len(where)):
        here = where[j]
        while where[queue[0][1]] < here - size:
            queue.popleft()
        best, back[j] = queue[0]
        cost[j] = best + size - here + fee[j]
        key = cost[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(where) - 1
    while j:
        cuts.append(j)
        j = back[j]
    return cuts[::-1]


class _Packer:
    """Turns a partition's documents into pieces, holding back the last sequences until
    their best end is known."""

    def __init__(self, symbols: list[str], size: int, end_id: int):
        self._size, self._end = size, np.array([end_id], dtype="<u4").tobytes()
        self._sentence = np.array([s.endswith((".", "!", "?", "Ċ")) for s in symbols])
        self._next = TaskContext.get().partitionId() << 33
        self._tokens = np.empty(0, dtype="<u4")
        self._ids: list = []
        self._begin = np.empty(0, dtype=np.int64)  # of documents, may lie before the tokens held
        self._count = np.empty(0, dtype=np.int64)

    def add(self, ids: list, tokens: list[bytes]) -> None:
        counts = np.array([len(t) // 4 + 1 for t in tokens], dtype=np.int64)
        ends = len(self._tokens) + np.cumsum(counts)
        self._ids += ids
        self._begin = np.concatenate([self._begin, ends - counts])
        self._count = np.concatenate([self._count, counts])
        new = np.frombuffer(self._end.join([*tokens, b""]), dtype="<u4")
        self._tokens = np.concatenate([self._tokens, new])

    def pieces(self, last: bool) -> dict[str, list] | None:
        n = len(self._tokens)
        if not n:
            return None
        fee = np.full(n + 1, -1)
        fee[::INNER_STEP] = INNER_CUT
        fee[1:][self._sentence[self._tokens]] = SENTENCE_CUT
        ends = self._begin + self._count
        fee[ends] = 0
        fee[0] = 0
        position = np.flatnonzero(fee >= 0)
        cuts = position[choose_cuts(position, fee[position], self._size)]
        if not last:
            cuts = cuts[:-4]
            if not len(cuts):
                return None
        done = int(cuts[-1])
        starts = np.unique(np.concatenate([[0], cuts, ends[ends < done]]))
        stops = starts[1:]
        starts = starts[:-1]
        doc = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right")
        opened = np.concatenate([[0], cuts])[window]
        data = self._tokens[:done].tobytes()
        out = {
            "id": [self._ids[i] for i in doc.tolist()],
            "start": starts - self._begin[doc], "length": stops - starts,
            "ids": [data[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())],
            "doc_tokens": self._count[doc], "sequence_id": self._next + window,
            "offset": starts - opened}
        self._next += len(cuts)
        kept = int(np.searchsorted(ends, done, side="right"))
        self._ids = self._ids[kept:]
        self._begin, self._count = self._begin[kept:] - done, self._count[kept:]
        self._tokens = self._tokens[done:]
        return out


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents with their place in a sequence of at most ``size`` tokens.

    Per piece: the document's id, ``start`` (its ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens`` (with the end token),
    ``sequence_id`` and ``offset`` in that sequence. Each input partition is
    packed by itself, in its order, so no text is shuffled.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        encoder = library_encoder(tokenizer_file)
        packer = _Packer(encoder.symbols, size, end_id)

        def table(last):
            if out := packer.pieces(last):
                ids = pa.array(out.pop("id"), kind)
                yield pa.RecordBatch.from_arrays(
                    [ids, *[pa.array(v, pa.binary() if k == "ids" else pa.int64())
                            for k, v in out.items()]], names=[id_col, *out])

        kind = pa.int64()
        for batch in batches:
            kind = batch.column(0).type
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in bounded_slices(texts):
                packer.add(ids[a:b], encoder.encode(texts[a:b]))
                yield from table(last=False)
        yield from table(last=True)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, "
             "sequence_id long, offset long")
