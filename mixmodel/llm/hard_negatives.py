"""Hard negatives for contrastive training, mined with an inverted multi-index.

For an anchor and one of its positives (its best matches of the same label), hard
negatives are the best rows of another label whose score lies in a window below
the positive's score: close enough to teach something, far enough to be no
mislabelled match. A score is the inner product of whole-number vectors.

Vectors are held in blocks of bounded size. A block learns one codebook for each
half of its vectors; the pair of nearest codes names a vector's cell. For an
anchor, a code's bound is the product with the code plus the anchor's length
times the code's radius, so the sum of two codes' bounds holds for every vector
of their cell. A heap visits cells in the order of that sum. A window is
certified once its last place scores above the next cell's bound, or once that
bound lies below the window. The search asks for that each time the rows seen have
doubled, and ends when all windows are certified.

The index is built once, as a table in the shared folder, and serves both the
search for positives and that for negatives. Defined results: rows with a null
id, label, vector or component take no part; shorter vectors are filled up with 0;
rows that repeat an id count once; a row is never its own match; equal scores go
to the smaller id; an anchor without positives gives no rows.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixmodel.session import scratch_path, ship_package

BLOCK_VECTORS, BLOCK_ANCHORS = 8_192, 4_096
#: Codes in the codebook of each half, and steps in learning them.
CODES, STEPS = 16, 5
#: Rows that a search scores before it first asks whether it is done.
FIRST_STRETCH = 256

_LEAST, _MOST = -2**62, 2**62


class Half:
    """The codebook of one half of a block's vectors, with the radius of each code."""

    def __init__(self, part: np.ndarray):
        part = part.astype(float)
        self.codes = part[:: -(-len(part) // CODES)].copy()
        for _ in range(STEPS):
            nearest, _ = self._assign(part)
            for c in np.unique(nearest):
                self.codes[c] = part[nearest == c].mean(axis=0)
        self.nearest, distance = self._assign(part)
        self.radius = np.zeros(len(self.codes))
        np.maximum.at(self.radius, self.nearest, distance)

    def _assign(self, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        square = ((self.codes ** 2).sum(axis=1) - 2 * part @ self.codes.T)
        nearest = square.argmin(axis=1)
        return nearest, np.linalg.norm(part - self.codes[nearest], axis=1)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes by the most that a vector of theirs can score, and these bounds."""
        most = self.codes @ query + np.linalg.norm(query) * self.radius
        order = np.argsort(-most, kind="stable")
        return order, most[order]


class MultiIndex:
    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self._middle = vectors.shape[1] // 2
        self._halves = Half(vectors[:, :self._middle]), Half(vectors[:, self._middle:])
        cell = self._halves[0].nearest * CODES + self._halves[1].nearest
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self._starts = np.searchsorted(cell[order], np.arange(CODES * CODES + 1))
        self._rows = np.arange(len(ids))
        for half in self._halves:
            del half.nearest

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells with a bound for the scores in them, highest bound first."""
        (first, a), (second, b) = (h.bounds(q) for h, q in zip(
            self._halves, np.split(query.astype(float), [self._middle])))
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = first[i] * CODES + second[j]
            yield 1 - bound, slice(self._starts[cell], self._starts[cell + 1])  # 1: rounding
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))

    def search(self, query_id: int, label: int, query: np.ndarray, same_label: bool,
               windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least and most score) the ids and scores of the best ``k`` rows of the
        same or of another label."""
        ids, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for bound, members in self._stretches(query):
            # A window is certain if it starts above the bound or has its k rows above it.
            if all(least > bound or np.count_nonzero((scores > bound) & (scores <= most)) >= k
                   for least, most in windows):
                break
            fits = members[((self.labels[members] == label) == same_label) & (self.ids[members] != query_id)]
            ids, scores = np.append(ids, self.ids[fits]), np.append(scores, self.vectors[fits] @ query)
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        out = []
        for least, most in windows:
            start = np.searchsorted(-scores, -most)
            stop = max(start, min(start + k, np.searchsorted(-scores, -least, side="right")))
            out.append((ids[start:stop], scores[start:stop]))
        return out

    def _stretches(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Rows of the cells in their order, each time about as many as before, with the bound that
        holds from there on."""
        held, first, size, seen = [], None, 0, 0
        for bound, members in self.cells(query):
            first = bound if first is None else first
            held.append(self._rows[members])
            size += members.stop - members.start
            if size > max(seen, FIRST_STRETCH):
                yield first, np.concatenate(held)
                held, first, size, seen = [], None, 0, seen + size
        if size:
            yield first, np.concatenate(held)


def _matrix(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, values in zip(out, vectors):
        row[:len(values)] = values
    return out


def _whole(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    return rows.where(F.col(vector_col).isNotNull() & ~F.exists(vector_col, F.isnull)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<long>").alias("vector")).dropna(subset=["id", "label"])


def _block(n: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")


def build_index(rows: DataFrame, path: str) -> DataFrame:
    """A table with one row per block of ``rows`` (id, label, vector): ``block``, ``index``."""
    blocks = 1 + rows.count() // BLOCK_VECTORS
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]

    def build(held: pa.Table) -> pa.Table:
        columns = zip(held["id"].to_pylist(), held["label"].to_pylist(), held["vector"].to_pylist())
        one = {row[0]: row for row in sorted(columns, reverse=True)}  # the least of each id stays
        ids, labels, vectors = zip(*one.values())
        index = MultiIndex(np.array(ids), np.array(labels), _matrix(vectors, width))
        return pa.table({"block": held["block"][:1], "index": [pickle.dumps(index)]})

    (rows.withColumn("block", _block(blocks)).groupBy("block")
     .applyInArrow(build, "block int, index binary").write.parquet(path))
    return rows.sparkSession.read.parquet(path)


def _search(index: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Per row of ``anchors`` (id, label, vector, array of windows) and window number ``w`` the
    ``k`` best matches ``match`` with ``rank`` and ``score``."""
    blocks = [r.block for r in index.select("block").collect()]
    groups = 1 + anchors.count() // BLOCK_ANCHORS
    asked = anchors.withColumn("part", _block(groups)).withColumn(
        "block", F.explode(F.array(*map(F.lit, blocks)).cast("array<int>")))
    held = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [[] for _ in range(4)]
        if asked.num_rows and held.num_rows:
            own = pickle.loads(held["index"][0].as_py())
            queries = _matrix(asked["vector"].to_pylist(), own.vectors.shape[1])
            rows = zip(asked["id"].to_pylist(), asked["label"].to_pylist(), queries,
                       asked["windows"].to_pylist())
            for query_id, label, query, windows in rows:
                spans = [(w["least"], w["most"]) for w in windows]
                for w, (ids, scores) in enumerate(own.search(query_id, label, query, same_label, spans, k)):
                    for column, values in zip(out, ([query_id] * len(ids), [w] * len(ids), ids, scores)):
                        column.extend(values)
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("id", "w", "match", "score"), out)})

    found = asked.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInArrow(
        search, "id long, w long, match long, score long")
    order = Window.partitionBy("id", "w").orderBy(F.desc("score"), "match")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), id_col: str = "vec_id",
                        label_col: str = "label", vector_col: str = "vector") -> DataFrame:
    """For each row of ``anchors`` and each of its best ``positives`` matches of the same label in
    ``rows``, the best ``negatives`` rows of another label that score from ``percent[0]`` to
    ``percent[1]`` hundredths of the positive: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score``, ``negative_score``. Vectors are arrays of whole numbers.
    """
    spark = rows.sparkSession
    ship_package(spark)
    index = build_index(_whole(rows, id_col, label_col, vector_col), scratch_path(spark, "multi-index"))
    asked = _whole(anchors, id_col, label_col, vector_col).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    anything = F.struct(F.lit(_LEAST).alias("least"), F.lit(_MOST).alias("most"))
    path = scratch_path(spark, "positives")
    _search(index, asked.withColumn("windows", F.array(anything)), True, positives).select(
        "id", "rank", "match", "score").write.parquet(path)
    near = spark.read.parquet(path)
    hundredth = lambda x: F.expr(f"(({x}) - pmod({x}, 100)) div 100")  # rounded down
    low, high = percent
    told = near.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", (-hundredth(f"-{low} * score")).alias("least"),
        hundredth(f"{high} * score").alias("most")))).alias("windows"))
    found = _search(index, asked.join(told, "id"), False, negatives)
    positive = near.select("id", (F.col("rank") - 1).cast("long").alias("w"),
                           F.col("match").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["id", "w"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("match").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
