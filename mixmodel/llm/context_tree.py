"""Language-model scores by context-tree weighting over bytes.

Each byte is coded as eight binary decisions. For every decision there is a
context tree whose nodes are the last 0 to 5 bytes; a node estimates its bit by
Krichevsky and Trofimov's rule, and the weighting mixes the estimates of all
depths by how well each explained the training text. Scores are log10
probabilities of a text in lower case (A-Z only) with an end mark; ``bits_per_byte``
is the code length that follows, so texts of any length compare.

Counts cover all training texts, and the tree keeps every context that occurs at
least ``MIN_COUNT`` times in them, so it grows with the corpus; what follows a rarer
context is pooled with its siblings. The tree is a Spark table with a row for each
context and following byte. Its branches are weighted side by side, one for each last two
bytes; only what lies above them is mixed in one place. Texts look up their frequent
rows in a broadcast table of bounded size and meet the others in a join.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixmodel.llm.chunk_cache import bounded_slices
from mixmodel.session import cut_lineage, ship_package

DEPTH = 5
#: Contexts of this length start the branches; those above them have at most 2**24 nodes.
BRANCH = 2
MIN_COUNT = 2
EDGE = b"\xff"  # never part of UTF-8; stands before, between and after texts
END_TOKEN = b"\n"  # the end of a text among its words
#: Words with at least this share of all tokens are looked up in the workers; there are
#: at most so many of them. Others meet their counts in a join.
FREQUENT_SHARE = 2**20
#: The same for contexts with their following byte, as a share of all training bytes.
FREQUENT_GRAM_SHARE = 2**23
#: Rows of the tree that one task weights at once, if no branch is larger.
BRANCH_ROWS = 2**17
LN2 = np.log(2)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one number (the byte lowest, the one before it
    highest), end marks included, and how many of them each text has."""
    gap = EDGE * DEPTH
    data = np.frombuffer(gap + b"".join([t + gap for t in texts]), dtype=np.uint8).astype(np.int64)
    grams = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        grams |= data[DEPTH - back:-back] << 8 * (DEPTH + 1 - back)
    size = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    own = np.tile([True, False], len(texts)).repeat(
        np.stack([size, np.full_like(size, DEPTH - 1)], axis=1).reshape(-1))
    return grams[own], size


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[first], np.add.reduceat(counts[order], first)


def corpus_counts(docs: DataFrame, learn: Column, text_col: str = "text") -> DataFrame:
    """Counts of words (``word``) and of contexts with the byte that follows (``gram``) in
    the rows where ``learn`` holds; grams that only other rows have count 0."""
    ship_package(docs.sparkSession)

    def table(words, grams, counts):
        return pa.RecordBatch.from_arrays(
            [pa.array([*words, *[None] * len(grams)], pa.binary()),
             pa.concat_arrays([pa.nulls(len(words), pa.int64()), pa.array(grams, pa.int64())]),
             pa.concat_arrays([pa.array(list(words.values()), pa.int64()), pa.array(counts, pa.int64())])],
            names=["word", "gram", "n"])

    def run(batches):
        none = np.empty(0, np.int64)
        words, grams, counts = Counter(), none, none
        for batch in batches:
            learnt = batch.column(1).to_pylist()
            texts = [(t or "").encode().lower() for t in batch.column(0).to_pylist()]
            for teaches in (True, False):
                chosen = [t for t, own in zip(texts, learnt) if own == teaches]
                for a, b in bounded_slices(chosen):
                    if teaches:
                        for text in chosen[a:b]:
                            words.update(text.split())
                        words[END_TOKEN] += b - a
                    own, n = np.unique(_grams(chosen[a:b])[0], return_counts=True)
                    grams, counts = _merge(np.concatenate([grams, own]),
                                           np.concatenate([counts, n * teaches]))
                    if len(words) > 1_000_000:
                        yield table(words, none, none)
                        words = Counter()
                    if len(grams) > 4_000_000:
                        yield table({}, grams, counts)
                        grams, counts = none, none
        yield table(words, grams, counts)

    return docs.select(text_col, F.coalesce(learn, F.lit(False))).mapInArrow(
        run, "word binary, gram long, n long").groupBy("word", "gram").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma for x >= 0.5: Stirling's series at x + 4, taken back by the recursion."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _log_evidence(n: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of bits with counts ``n[0]`` and ``n[1]``."""
    return _log_gamma(n[0] + 0.5) + _log_gamma(n[1] + 0.5) - np.log(np.pi) - _log_gamma(n.sum(axis=0) + 1.0)


def _estimate(n: np.ndarray) -> np.ndarray:
    return (n[1] + 0.5) / (n.sum(axis=0) + 1.0)


def _sums(at: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(at, row) for row in n])


class Decision:
    """The context trees of one binary decision between two depths.

    A node is a context and the bits already decided (``context << 8 | bits``);
    ``n`` holds how often 0 and 1 followed at the nodes of depth ``bottom``, and
    ``contexts`` the number of bytes after each context, by depth. ``weight`` replaces
    the evidence of the lowest nodes where deeper ones have been weighted before.
    """

    def __init__(self, node: np.ndarray, n: np.ndarray, top: int, bottom: int,
                 contexts: dict[int, tuple[np.ndarray, np.ndarray]], weight: np.ndarray | None = None):
        self.levels = []
        below = None
        for depth in range(bottom, top - 1, -1):
            evidence = _log_evidence(n)
            if below is None:
                weighted, rest = evidence if weight is None else weight, None
            else:
                weighted = np.logaddexp(evidence, below + _log_evidence(rest)) - LN2
            keys, totals = contexts[depth]
            kept = totals[np.searchsorted(keys, node >> 8)] >= MIN_COUNT if depth else np.ones(len(node), bool)
            parents, parent = np.unique(node >> 16 << 8 | node & 255, return_inverse=True)
            self.levels.append((evidence, weighted, n, rest, kept, parent))
            if depth == top:
                self.node, self.weight = node, weighted
            below = np.bincount(parent, weighted * kept)
            node, n, rest = parents, _sums(parent, n), _sums(parent, n * ~kept)
        self.levels.reverse()

    def descend(self, reach: np.ndarray, above: np.ndarray, whole: bool) -> tuple[np.ndarray, np.ndarray]:
        """From the share of the mixture that reaches the top nodes, and the part of the
        estimate mixed above them, to the same for the lowest nodes; ``whole`` adds these too."""
        for i, (evidence, weighted, n, rest, kept, parent) in enumerate(self.levels):
            lowest = i == len(self.levels) - 1
            if i:  # below a context that is not kept, the estimate is that of its pooled siblings
                reach, above = np.where(kept, reach[parent], 0), np.where(kept, above[parent], pooled[parent])
            if lowest and not whole:
                break
            stay = 1.0 if lowest else np.exp(evidence - LN2 - weighted)
            above = above + reach * stay * _estimate(n)
            reach = reach * (1 - stay)
            if not lowest:
                pooled = above + reach * np.where(rest.sum(axis=0) > 0, _estimate(rest), _estimate(n))
        return reach, above


def _context_totals(context: np.ndarray, n: np.ndarray, top: int, bottom: int) -> dict:
    levels = {}
    for depth in range(bottom, top - 1, -1):
        levels[depth] = context, n = _merge(context, n)
        context = context >> 8
    return levels


def _decisions(gram: np.ndarray, n: np.ndarray):
    """For each bit of a byte: the place of every gram among the lowest nodes, its bit, and
    the trees below the branches' first contexts."""
    contexts = _context_totals(gram >> 8, n, BRANCH, DEPTH)
    for bit in range(8):
        node, at = np.unique(gram >> 8 << 8 | (gram & 255) >> 8 - bit, return_inverse=True)
        one = gram >> 7 - bit & 1
        yield at, one, Decision(node, _sums(at, np.stack([n * (1 - one), n * one])), BRANCH, DEPTH, contexts)


def mix_above_branches(tops: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit: the nodes where the branches start, the share of the mixture that
    reaches them and what is mixed above them."""
    tops = tops.sort_values(["bit", "node"])
    first = tops[tops["bit"] == 0]
    contexts = _context_totals(first["node"].to_numpy() >> 8, (first["zeros"] + first["ones"]).to_numpy(), 0, BRANCH)
    mixed = []
    for bit in range(8):
        own = tops[tops["bit"] == bit]
        node = own["node"].to_numpy()
        above = Decision(node, own[["zeros", "ones"]].to_numpy().T, 0, BRANCH, contexts, own["weight"].to_numpy())
        start = np.ones(len(above.node))
        mixed.append((node, *above.descend(start, 0 * start, whole=False)))
    return mixed


def learn_tree(counts: DataFrame) -> DataFrame:
    """The log10 probability of each ``gram`` of ``corpus_counts``: of its byte in its context."""
    spark = counts.sparkSession
    grams = counts.where(F.col("gram").isNotNull()).select("gram", "n")
    tasks = grams.count() // BRANCH_ROWS + 1
    branches = grams.groupBy(F.pmod(F.hash(F.shiftright("gram", 8 * (DEPTH + 1 - BRANCH))), F.lit(tasks)))

    def columns(table):
        gram, n = (table.column(c).to_numpy() for c in ("gram", "n"))
        order = np.argsort(gram)
        return gram[order], n[order]

    def weigh(table):
        parts = []
        for bit, (_, _, trees) in enumerate(_decisions(*columns(table))):
            zeros, ones = trees.levels[0][2]
            parts.append(pd.DataFrame({"bit": bit, "node": trees.node, "zeros": zeros, "ones": ones,
                                       "weight": trees.weight}))
        return pa.Table.from_pandas(pd.concat(parts), preserve_index=False)

    tops = branches.applyInArrow(weigh, "bit long, node long, zeros double, ones double, weight double").toPandas()
    shared = spark.sparkContext.broadcast(mix_above_branches(tops))

    def mix(table):
        gram, n = columns(table)
        log10 = np.zeros(len(gram))
        for (at, one, trees), (node, reach, above) in zip(_decisions(gram, n), shared.value):
            start = np.searchsorted(node, trees.node)
            p = trees.descend(reach[start], above[start], whole=True)[1][at]
            log10 += np.log10(np.clip(np.where(one == 1, p, 1 - p), 1e-12, 1))
        return pa.table({"gram": gram, "n": n, "log10": log10})

    return branches.applyInArrow(mix, "gram long, n long, log10 double")


def _binary_keys(grams: np.ndarray) -> pa.Array:
    """Grams as binary values that no word equals: a space, then context and byte."""
    width = DEPTH + 2
    keys = np.full((len(grams), width), ord(" "), dtype=np.uint8)
    keys[:, 1:] = grams.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 1 - width:]
    offsets = np.arange(len(grams) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(grams), [None, pa.py_buffer(offsets), pa.py_buffer(keys)])


def score_documents(docs: DataFrame, learn: Column, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` by models learnt from the rows where ``learn`` holds.

    Per row of ``docs``: ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    frequencies), ``score`` (by the context tree) and ``bits_per_byte`` (the tree's code
    length, the end mark counted as a byte). A null text is an empty one, repeated rows
    and rows without an id are scored one by one, and an empty table gives no rows.
    """
    counts = cut_lineage(corpus_counts(docs, learn, text_col))
    words = counts.where(F.col("word").isNotNull()).select("word", "n")
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    floor = n + 0.1 * (distinct + 1)
    frequent_word = F.col("n") >= n / FREQUENT_SHARE
    known = words.where(frequent_word).toPandas()
    tree = cut_lineage(learn_tree(counts))
    n_bytes = tree.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent_gram = (F.col("n") > 0) & (F.col("n") >= n_bytes / FREQUENT_GRAM_SHARE)
    grams = tree.where(frequent_gram).select("gram", "log10").toPandas().sort_values("gram")
    shared = docs.sparkSession.sparkContext.broadcast(
        (dict(zip(map(bytes, known["word"]), np.log10((known["n"] + 0.1) / floor))),
         np.append(grams["gram"].to_numpy(np.int64), -1), np.append(grams["log10"].to_numpy(float), 0.0)))

    def run(batches):
        frequent, known_grams, log10 = shared.value
        log = frequent.get
        for batch in batches:
            texts = [(t or "").encode().lower() for t in batch.column(2).to_pylist()]
            for a, b in bounded_slices(texts):
                owner, rare, times = [], [], []
                sizes, seen, sums = [], [], []
                for i, text in enumerate(texts[a:b], start=a):
                    own = text.split()
                    own.append(END_TOKEN)
                    logs = list(map(log, own))
                    missing = Counter(w for w, x in zip(own, logs) if x is None) if None in logs else {}
                    sizes.append(len(own))
                    seen.append(len(own) - sum(missing.values()))
                    sums.append(sum(x for x in logs if x is not None))
                    owner += [i] * len(missing)
                    rare += missing
                    times += missing.values()
                m = b - a
                found, length = _grams(texts[a:b])
                at = np.searchsorted(known_grams[:-1], found)
                hit = known_grams[at] == found
                scores = np.add.reduceat(np.where(hit, log10[at], 0.0), np.cumsum(length) - length)
                other = np.flatnonzero(~hit)
                rows = np.concatenate([np.arange(a, b), np.array(owner, np.int64),
                                       np.arange(a, b).repeat(length)[other]])
                pad = len(rows) - m
                filled = lambda values, kind: pa.concat_arrays([pa.array(values, kind), pa.nulls(pad, kind)])
                # One row for the text itself, under a key that is no word, and one per rarer word or gram.
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)),
                     pa.concat_arrays([batch.column(1).slice(a, m), pa.nulls(pad, batch.column(1).type)]),
                     pa.concat_arrays([pa.array([*(b"\n%d" % i for i in range(m)), *rare], pa.binary()),
                                       _binary_keys(found[other])]),
                     pa.concat_arrays([pa.nulls(m, pa.int64()), pa.array(times, pa.int64()),
                                       pa.nulls(len(other), pa.int64())]),
                     filled(sizes, pa.int64()), filled(seen, pa.int64()), filled(length, pa.int64()),
                     filled(sums, pa.float64()), filled(scores, pa.float64())],
                    names=["row", "id", "key", "times", "n_tokens", "n_known", "n_bytes", "base", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), id_col, text_col).mapInArrow(
        run, f"row long, id {kind}, key binary, times long, n_tokens long, n_known long, n_bytes long, "
             "base double, score double")
    gram_key = F.unhex(F.concat(F.lit("20"), F.lpad(F.hex("gram"), 2 * (DEPTH + 1), "0")))
    rare = words.where(~frequent_word).select(
        F.col("word").alias("key"), F.col("n").alias("count"), F.lit(None).cast("double").alias("log10")
    ).unionAll(tree.where(~frequent_gram).select(gram_key, F.lit(None).cast("long"), "log10"))
    joined = rows.join(rare, "key", "left")
    log = F.log10((F.coalesce("count", F.lit(0)) + 0.1) / floor)
    total = lambda values: F.coalesce(F.sum(values), F.lit(0))
    return joined.groupBy("row").agg(
        F.max("id").alias(id_col), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + total(F.when(F.col("count").isNotNull(), F.col("times")))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.sum("base") + total(F.col("times") * log)).alias("base_score"),
        (F.sum("score") + total("log10")).alias("score"), F.sum("n_bytes").alias("n_bytes")
    ).select(id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score",
             (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))
