"""Exact ranked search of documents for a set of query texts.

A document's score for a query is the sum, over the query's terms, of the term's
weight (rarer terms weigh more) times its saturating, length-adjusted frequency
in the document. All of it is whole-number arithmetic, so equal scores are equal.

The documents are first reduced to a table of how often each holds the queries'
terms. A task then takes that table in shards of bounded size. In a shard, the
posting list of a term is divided into blocks of similar documents, and each block
keeps the largest value of every coordinate (term) among its documents. The
product of a query with that summary bounds the score of each document in the
block, so a block is left out only if its bound lies below the score of the
query's last place. Lists are opened from the rarest term on, until the terms
that remain can't lift a document into the result any more.

Terms are runs of ASCII letters and digits and of any characters beyond ASCII;
only A-Z are lower-cased. Defined results: a null or term-less text is never
found and counts for nothing; a query without terms finds nothing; repeated
rows are found, and repeated queries answered, one by one; documents without an
id count in the statistics but are not ranked.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixmodel.llm.chunk_cache import bounded_slices
from mixmodel.session import scratch_path, ship_package

#: Queries, and distinct terms of these, that one pass over the documents answers.
QUERIES, QUERY_TERMS = 1_024, 8_192
#: Values (documents times query terms) that a task holds for a shard.
SHARD_VALUES = 2**24
#: Documents in a block, about.
BLOCK = 64
#: Numbers that stand for a document when its neighbours are sought.
SKETCH = 16

_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


@dataclass
class QuerySet:
    """Queries that are searched together: their ids and the terms of each with repeats."""

    ids: list
    terms: list[Counter]

    @property
    def vocabulary(self) -> list[bytes]:
        return list(dict.fromkeys(chain.from_iterable(self.terms)))


def query_sets(queries: DataFrame, id_col: str, text_col: str) -> Iterator[QuerySet]:
    """The queries in sets of bounded size (one with too many terms is a set of its own)."""
    held, known = QuerySet([], []), set()
    for query_id, text in queries.select(id_col, text_col).toLocalIterator():
        terms = Counter(terms_of(text))
        if len(held.ids) == QUERIES or held.ids and len(known | terms.keys()) > QUERY_TERMS:
            yield held
            held, known = QuerySet([], []), set()
        held.ids.append(query_id)
        held.terms.append(terms)
        known |= terms.keys()
    if held.ids:
        yield held


def count_terms(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Per document ``id``, ``length`` (terms with repeats), and the numbers in ``vocabulary`` of
    the terms it holds with their ``counts``."""
    ship_package(docs.sparkSession)

    def run(batches):
        number = {t: i for i, t in enumerate(vocabulary)}.get
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in bounded_slices([t or "" for t in texts]):
                terms = [terms_of(t) for t in texts[a:b]]
                length = np.fromiter(map(len, terms), np.int64, b - a)
                found = np.fromiter(map(number, chain.from_iterable(terms), repeat(-1)), np.int64,
                                    int(length.sum()))
                place = np.repeat(np.arange(b - a), length) * len(vocabulary) + found
                place, counts = np.unique(place[found >= 0], return_counts=True)
                row, term = np.divmod(place, max(len(vocabulary), 1))
                ends = pa.array(np.searchsorted(row, np.arange(b - a + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(length),
                     pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))],
                    names=["id", "length", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "id long, length long, terms array<int>, counts array<int>")


class RankedSearch:
    """Keeps the best documents of each query while shards of documents go by."""

    def __init__(self, queries: list[dict[int, int]], weights: np.ndarray, k: int,
                 n_docs: int, total_length: int):
        self._k, self._n, self._total = k, n_docs, total_length
        # Rare terms first: the numbers of terms follow that order from here on.
        order = np.argsort(-weights, kind="stable")
        self._number = np.empty_like(order)
        self._number[order] = np.arange(len(order))
        self._coef = np.zeros((len(queries), len(weights)), dtype=np.int64)
        for row, terms in zip(self._coef, queries):
            for term, times in terms.items():
                row[self._number[term]] = times * weights[term]
        self._terms = [np.flatnonzero(row) for row in self._coef]
        self.ids = [np.empty(0, dtype=np.int64) for _ in queries]
        self.scores = [np.empty(0, dtype=np.int64) for _ in queries]
        self._floor = np.zeros(len(queries))  # what a document must reach to be taken in
        self._directions = np.random.default_rng(0).standard_normal((len(weights), SKETCH), dtype=np.float32)
        self.opened = self.skipped = 0

    def add(self, ids: np.ndarray, length: np.ndarray, doc: np.ndarray, term: np.ndarray,
            count: np.ndarray) -> None:
        """Search one shard; ``doc``, ``term`` and ``count`` say what its documents hold."""
        scale = 75 + 25 * length * self._n // max(self._total, 1)
        value = 10**9 * count // (1000 * count + 12 * scale[doc])  # below 10**6: exact as float32
        term = self._number[term]
        held = np.zeros((len(ids), self._coef.shape[1]), dtype=np.float32)
        held[doc, term] = value
        sketch = held @ self._directions
        sketch /= np.linalg.norm(sketch, axis=1, keepdims=True) + 1e-9
        seen = np.zeros((len(self.ids), len(ids)), dtype=bool)
        # What all lists from a term on can add to a query's score.
        ahead = np.cumsum((self._coef * held.max(axis=0, initial=0).astype(np.int64))[:, ::-1], axis=1)[:, ::-1]
        by_term = np.argsort(term, kind="stable")
        starts = np.searchsorted(term[by_term], np.arange(self._coef.shape[1] + 1))
        for t in range(self._coef.shape[1]):
            docs = doc[by_term[starts[t]:starts[t + 1]]]
            asking = np.flatnonzero((self._coef[:, t] > 0) & (ahead[:, t] >= self._floor))
            if len(docs) and len(asking):
                self._open(asking, docs, held, sketch, ids, seen)

    def _open(self, asking, docs, held, sketch, ids, seen) -> None:
        docs, starts = self._blocks(docs, sketch)
        # Coordinates that count for these queries; the summary needs no others.
        used = np.unique(np.concatenate([self._terms[q] for q in asking.tolist()]))
        summary = np.maximum.reduceat(held[np.ix_(docs, used)], starts, axis=0)
        bound = self._coef[np.ix_(asking, used)].astype(float) @ summary.T.astype(float)
        reach = bound * (1 + 1e-9) >= self._floor[asking, None]
        self.opened += int(reach.sum())
        self.skipped += int((~reach).sum())
        block = np.repeat(np.arange(len(starts)), np.diff([*starts, len(docs)]))
        for q, blocks in zip(asking.tolist(), reach):
            some = docs[blocks[block]]
            some = some[~seen[q, some]]
            if len(some):
                seen[q, some] = True
                terms = self._terms[q]
                self._take(q, ids[some], held[np.ix_(some, terms)].astype(np.int64) @ self._coef[q, terms])

    @staticmethod
    def _blocks(docs, sketch) -> tuple[np.ndarray, np.ndarray]:
        """A posting list ordered by blocks of similar documents, and where each block starts."""
        n = -(-len(docs) // BLOCK)
        if n == 1:
            return docs, np.zeros(1, dtype=np.int64)
        own = sketch[docs]
        nearest = np.argmax(own @ own[:: -(-len(docs) // n)].T, axis=1)
        order = np.argsort(nearest, kind="stable")
        return docs[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))

    def _take(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self._floor[q])
        if good.any():
            ids, scores = np.append(self.ids[q], ids[good]), np.append(self.scores[q], scores[good])
            best = np.lexsort((ids, -scores))[:self._k]
            self.ids[q], self.scores[q] = ids[best], scores[best]
            if len(best) == self._k:
                self._floor[q] = self.scores[q][-1]


def _search(spark, counted: DataFrame, asked: QuerySet, k: int) -> DataFrame:
    size = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    n_docs, total = map(int, size)
    vocabulary = asked.vocabulary
    found_in = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found_in[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                        for n in found_in.tolist()], dtype=np.int64)
    number = {t: i for i, t in enumerate(vocabulary)}
    queries = [{number[t]: n for t, n in terms.items()} for terms in asked.terms]
    shard = max(64, SHARD_VALUES // max(len(vocabulary), 1))

    def run(batches):
        search = RankedSearch(queries, weights, k, n_docs, total)
        for batch in batches:
            for a in range(0, batch.num_rows, shard):
                part = batch.slice(a, shard)
                terms, counts = part.column(2), part.column(3)
                sizes = np.diff(terms.offsets.to_numpy())
                search.add(part.column(0).to_numpy(), part.column(1).to_numpy(),
                           np.repeat(np.arange(part.num_rows), sizes),
                           terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64))
        sizes = [len(x) for x in search.ids]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int32()),
             pa.array(np.concatenate(search.ids)), pa.array(np.concatenate(search.scores))],
            names=["query", "id", "score"])

    best = counted.where("id IS NOT NULL AND size(terms) > 0").select("id", "length", "terms", "counts") \
        .mapInArrow(run, "query int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, query_id: str = "item_id",
                   query_text: str = "text", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: its id, ``rank`` from 1, the document's id (a whole
    number) and ``score``. Equal scores go to the smaller id.

    Each set of queries takes one pass over the documents, however many there are.
    """
    spark = docs.sparkSession
    kind = queries.schema[query_id].dataType.simpleString()
    names = ["query", query_id]
    parts = [spark.createDataFrame([], f"`{query_id}` {kind}, rank int, `{id_col}` long, score long")]
    for asked in query_sets(queries, query_id, query_text):
        path = scratch_path(spark, "term-counts")
        count_terms(docs, asked.vocabulary, id_col, text_col).write.parquet(path)
        best = _search(spark, spark.read.parquet(path), asked, k)
        ids = spark.createDataFrame(list(enumerate(asked.ids)), f"query int, `{names[1]}` {kind}")
        parts.append(best.join(F.broadcast(ids), "query").select(
            query_id, "rank", F.col("id").alias(id_col), "score"))
    return reduce(DataFrame.unionByName, parts)
