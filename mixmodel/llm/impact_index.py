"""Exact top-k inner-product search over an impact-ordered index.

Vectors hold whole numbers. Within a block of vectors, every component has
posting segments: the vectors whose value falls in the same range, best range
first. For a query, the segments of all components are processed one at a time
by descending impact (weight times the range's lead over the component's worst
value). After some segments the search tests whether any vector beyond a short
list could still reach the k-th best score; once the bound rules that out it
stops and scores the list exactly.

Queries and candidates meet in blocks of bounded size. Defined results: rows with a null
vector or a null component take no part; shorter vectors are filled up with 0;
equal scores go to the smaller id; a row never finds itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixmodel.session import ship_package

LEVELS = 8
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 2_048
#: Tests for the end of a search happen after each such share of its segments.
TESTS = 8


class ImpactIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self._ids, self._vectors = ids[order], vectors[order]
        n, width = vectors.shape
        self._low, self._high = self._vectors.min(axis=0), self._vectors.max(axis=0)
        step = np.maximum((self._high - self._low) // LEVELS + 1, 1)
        level = (self._vectors - self._low) // step
        # Segments of component d and level l: postings[bound[d, l]:bound[d, l + 1]].
        by_level = np.argsort(level, axis=0, kind="stable")
        self._postings = by_level.T.astype(np.intp).reshape(-1)
        counts = np.stack([np.bincount(level[:, d], minlength=LEVELS) for d in range(width)])
        self._stop = np.cumsum(counts).reshape(width, LEVELS)
        self._start = self._stop - counts
        edge = self._low[:, None] + step[:, None] * np.arange(LEVELS)
        self._least, self._most = edge, np.minimum(edge + step[:, None] - 1, self._high[:, None])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k``."""
        weight = query[:, None]
        worst = np.minimum(query * self._low, query * self._high)[:, None]
        sure = np.minimum(weight * self._least, weight * self._most) - worst
        possible = np.maximum(weight * self._least, weight * self._most) - worst
        used = np.flatnonzero((self._stop > self._start).reshape(-1) & (possible.reshape(-1) > 0))
        used = used[np.argsort(-possible.reshape(-1)[used], kind="stable")]
        component = used // LEVELS
        impact = possible.reshape(-1)[used]
        slack = (possible - sure).max(axis=1)  # by which a seen value may exceed its segment's least
        total = np.zeros(len(self._ids), dtype=np.int64)
        least = sure.reshape(-1)[used].tolist()
        start, stop = self._start.reshape(-1)[used].tolist(), self._stop.reshape(-1)[used].tolist()
        tests = {len(used) * t // TESTS for t in range(2, TESTS)}
        short = None
        for s in range(len(used)):
            if s in tests:
                # What a vector may still gain: in each component its next segment or the slack.
                ahead = np.zeros(len(query), dtype=np.int64)
                rest, where = np.unique(component[s:], return_index=True)
                ahead[rest] = impact[s:][where]
                gain = np.maximum(ahead, slack).sum()
                if len(total) > k:
                    floor = np.partition(total, -k - 1)[-k - 1]  # one of them may be the query itself
                    reach = np.flatnonzero(total + gain >= floor)
                    if len(reach) <= max(64, len(total) // 64):
                        short = reach
                        break
            total[self._postings[start[s]:stop[s]]] += least[s]
        if short is None:
            gain = slack.sum()
            floor = np.partition(total, -k - 1)[-k - 1] if len(total) > k else 0
            short = np.flatnonzero(total + gain >= floor)
        short = short[self._ids[short] != query_id]
        scores = self._vectors[short] @ query
        best = np.lexsort((self._ids[short], -scores))[:k]
        return self._ids[short][best], scores[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), dtype=np.int64)
    for row, values in zip(out, column.to_pylist()):
        row[:len(values)] = values
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """For each row of ``queries`` its ``k`` best rows of ``vectors`` (array<long>): ``query_id``,
    ``rank`` from 1, the id and ``score``."""
    ship_package(vectors.sparkSession)
    whole = lambda df: df.where(
        F.col(vector_col).isNotNull() & ~F.exists(vector_col, F.isnull)
    ).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    vectors, queries = whole(vectors), whole(queries)
    blocks = 1 + vectors.count() // BLOCK_VECTORS
    query_blocks = 1 + queries.count() // BLOCK_QUERIES
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    candidates = vectors.withColumn("block", own(blocks)).withColumn("query_block", every(query_blocks))
    asked = queries.withColumn("query_block", own(query_blocks)).withColumn("block", every(blocks))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if asked.num_rows and held.num_rows:
            width = max(max(map(len, t["vector"])) for t in (asked, held))
            index = ImpactIndex(held["id"].to_numpy(), _matrix(held["vector"], width))
            for query_id, query in zip(asked["id"].to_pylist(), _matrix(asked["vector"], width)):
                ids, scores = index.search(query_id, query, k)
                found += [(query_id, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
        columns = zip(*found) if found else ([], [], [])
        return pa.table(dict(zip(("query_id", "id", "score"), (pa.array(c, pa.int64()) for c in columns))))

    found = asked.groupBy("block", "query_block").cogroup(
        candidates.groupBy("block", "query_block")).applyInArrow(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
