"""Groups of documents whose word n-gram sets are similar (Jaccard).

Documents with equal sets become one class first. Classes meet in groups where
a prefix tree over their globally ordered sets finds the similar ones: sets with
the same first members share a path and its partial overlap, and a subtree is
left as soon as the members that remain cannot reach the needed overlap.

Which classes meet: a key joins a set's smallest members under two hash orders,
and each set has ``KEYS`` of them. Two sets of Jaccard similarity s agree on one
key with probability s**2, so a pair at 0.75 misses all 30 with probability
(1 - 0.75**2)**30, about 2e-11, while sets that share no more than a passage seldom
meet. The first round uses few keys and joins most copies; the second uses all keys
whose classes are not yet in one component.

Groups of more than ``BLOCK`` classes are split: in the first round into blocks that all
hold one common class, in the second into every pair of blocks.

Defined results: a text with fewer words than n is one n-gram; a text that is
null or has no word has an empty set and links with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixmodel.llm.components import connected_components
from mixmodel.llm.set_trie import similar_groups
from mixmodel.session import cut_lineage, ship_package

KEYS, FIRST_KEYS = 30, 3
BLOCK = 4096
_FILTER_WORDS = 2**20  # of 64 bits

_rng = np.random.default_rng(24)
#: Odd factors and offsets that make each order's hash of an n-gram's hash.
_FACTORS = _rng.integers(0, 2**63, (2 * KEYS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 2**63, (2 * KEYS, 1), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Ascending distinct 64-bit hashes of a text's word n-grams (A-Z in lower case)."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    out = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        out = _mix(out) + hashes[k:k + len(out)]
    return np.unique(_mix(out))


def order_keys(members: np.ndarray) -> np.ndarray:
    """A set's keys: its smallest hashes under two orders each, made distinct between keys."""
    least = np.full(2 * KEYS, 2**64 - 1, dtype=np.uint64)
    for k in range(0, len(members), 2048):
        part = members[k:k + 2048] * _FACTORS + _OFFSETS
        np.minimum(least, part.min(axis=1), out=least)
    first, second = least.reshape(2, KEYS)
    return _mix(_mix(first + np.arange(KEYS, dtype=np.uint64)) + second).view(np.int64)


def ngram_signatures(docs: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id``, set size, a 128-bit digest of the set and its keys."""
    import xxhash

    def run(batches):
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column(1):
                members = ngram_set(text.as_py(), n)
                sizes.append(len(members))
                digests.append(xxhash.xxh3_128_digest(members.tobytes()))
                keys.append(order_keys(members) if len(members) else members.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["id", "n_shingles", "digest", "keys"])

    return docs.select(id_col, text_col).mapInArrow(
        run, "id long, n_shingles long, digest binary, keys array<long>")


def _marks(rows: DataFrame, slot: str) -> np.ndarray:
    """A bit for every ``slot`` number of ``rows``, in a table of fixed size. Numbers that fall
    on the same bit only let a few more sets take part."""
    words = rows.select(F.expr(slot).alias("slot")).groupBy(
        F.expr(f"shiftrightunsigned(slot, 6) & {_FILTER_WORDS - 1}").alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits")).toPandas()
    bits = np.zeros(_FILTER_WORDS, dtype=np.int64)
    bits[words["word"]] = words["bits"]
    return bits.view(np.uint64)


def _marked(marks: np.ndarray, slots: np.ndarray) -> np.ndarray:
    slots = slots.view(np.uint64)
    word = marks[(slots >> np.uint64(6)) & np.uint64(_FILTER_WORDS - 1)]
    return (word >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def block_of(own: int, blocks: int) -> int:
    """The block of an id, by its hash, so that ids with a common remainder spread too."""
    return int(_mix(np.array([own], dtype=np.int64).view(np.uint64))[0]) % blocks


def _link_round(docs: DataFrame, wanted: DataFrame, n: int, percent: int, all_pairs: bool,
                id_col: str, text_col: str) -> DataFrame:
    """Edges found among classes that share a key of ``wanted`` (``id``, ``key``)."""
    marks = [_marks(wanted, slot) for slot in ("key ^ shiftleft(id, 20)", "id")]
    large = {r.key: (-(-r.n // BLOCK), r.first) for r in wanted.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where(F.col("n") > BLOCK).collect()}
    shared = docs.sparkSession.sparkContext.broadcast((marks, large))

    def parts(large: dict, key: int, own: int) -> list[int]:
        """The blocks of a key's group in which a class takes part."""
        if key not in large:
            return [0]
        blocks, first = large[key]
        mine = block_of(own, blocks)
        if all_pairs:
            return [min(mine, b) * blocks + max(mine, b) for b in range(blocks)]
        return list(range(blocks)) if own == first else [mine]

    def run(batches):
        (pairs, owners), large = shared.value
        for batch in batches:
            keys, where, ids, sets, held = [], [], [], [], 0
            batch = batch.filter(batch.column(0).is_valid())
            # Most texts share no key and need no set here.
            batch = batch.filter(pa.array(_marked(owners, batch.column(0).to_numpy().astype(np.int64))))
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                members = ngram_set(text.as_py(), n)
                if len(members):
                    found = order_keys(members)
                    marked = found[_marked(pairs, found ^ np.int64(own << 20))]
                    for key in marked.tolist():
                        for part in parts(large, key, own):
                            keys.append(key)
                            where.append(part)
                            ids.append(own)
                            sets.append(members.tobytes())
                            held += len(sets[-1])
                if held > 2**24:
                    yield table(keys, where, ids, sets)
                    keys, where, ids, sets, held = [], [], [], [], 0
            if keys:
                yield table(keys, where, ids, sets)

    def table(keys, where, ids, sets):
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(where, pa.int64()), pa.array(ids, pa.int64()),
             pa.array(sets, pa.binary())], names=["key", "part", "id", "members"])

    def join(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in group["members"]]
        sets = [sets[i] for i in order]
        ids = ids[order]
        first = similar_groups(sets, percent)
        linked = first != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[first[linked]], pa.int64())})

    sets = docs.select(id_col, text_col).mapInArrow(run, "key long, part long, id long, members binary")
    return cut_lineage(sets.groupBy("key", "part").applyInArrow(join, "a long, b long").distinct())


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row: its id (a whole number), ``n_shingles`` (size of its n-gram set) and
    ``component_id``, the smallest id that links of at least ``percent`` % reach."""
    ship_package(docs.sparkSession)
    signatures = cut_lineage(ngram_signatures(docs, n, id_col, text_col))
    filled = signatures.where("n_shingles > 0 AND id IS NOT NULL")
    # Equal sets are one class, named by its smallest id.
    classes = cut_lineage(filled.groupBy("digest").agg(
        F.min(F.struct("id", "keys")).alias("c")).select("digest", "c.id", "c.keys"))
    keys = classes.select("id", F.posexplode("keys").alias("place", "key"))
    shared = lambda df, by: df.join(
        df.groupBy("key").agg(F.min(by).alias("lo"), F.max(by).alias("hi")).where("lo < hi").select("key"),
        "key", "left_semi")
    wanted = cut_lineage(shared(keys.where(F.col("place") < FIRST_KEYS), "id").select("id", "key"))
    edges = _link_round(docs, wanted, n, percent, False, id_col, text_col)
    found = connected_components(edges)
    labelled = keys.join(found, keys["id"] == found["node"], "left").select(
        "id", "key", F.coalesce("component", "id").alias("label"))
    wanted = cut_lineage(shared(labelled, "label").select("id", "key"))
    edges = edges.unionByName(_link_round(docs, wanted, n, percent, True, id_col, text_col))
    found = connected_components(edges)
    named = classes.join(found, classes["id"] == found["node"], "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return signatures.join(named, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component", "id").alias("component_id"))
