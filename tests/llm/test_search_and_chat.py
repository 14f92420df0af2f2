"""Ranked search, hard negatives and chat examples against plain restatements.

All texts, vectors and chat turns here are made up for the tests.
"""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mixmodel.llm import blocked_ranking, chat_format, hard_negatives, queries


def ranked(texts, query, k):
    """(score, document) of the best ``k``, scored term by term."""
    terms = [(i, Counter(blocked_ranking.terms_of(t))) for i, t in texts]
    n_docs = sum(1 for _, c in terms if c)
    total = sum(c.total() for _, c in terms)
    held = Counter(t for _, c in terms for t in c)
    out = []
    for i, c in terms:
        scale = 75 + 25 * c.total() * n_docs // max(total, 1)
        score = sum(
            times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
            * (10**9 * c[t] // (1000 * c[t] + 12 * scale))
            for t, times in Counter(blocked_ranking.terms_of(query)).items() if c[t])
        if score and i is not None:
            out.append((-score, i))
    return [(i, -s) for s, i in sorted(out)[:k]]


def test_terms_are_ascii_letters_digits_and_all_beyond():
    words = ["ab", "c3", "É\u00a0x", "z"]
    assert blocked_ranking.terms_of("Ab-c3_É\u00a0x\x0bZ\x7f") == [w.encode() for w in words]
    assert blocked_ranking.terms_of(None) == blocked_ranking.terms_of(" .-") == []


@pytest.mark.parametrize("sizes", [(2**24, 8_192), (640, 12)])
def test_ranked_search_equals_full_scoring(spark, monkeypatch, sizes):
    """Also with many shards and several sets of queries."""
    monkeypatch.setattr(blocked_ranking, "SHARD_VALUES", sizes[0])
    monkeypatch.setattr(blocked_ranking, "QUERY_TERMS", sizes[1])
    monkeypatch.setattr(blocked_ranking, "BLOCK", 8)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(60)], k=n))
    texts = [text(rng.randint(1, 40)) for _ in range(300)]
    texts += [None, "", "...", "w1 " * 20_000, *[texts[0]] * 30]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[1]), (5, texts[5])]
    asked = [(i, text(8)) for i in range(10)] + [(10, None), (11, "unknown"), (12, texts[0]), (12, texts[0])]
    found = blocked_ranking.rank_documents(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in asked], "item_id long, text string, rank int"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    want = [(q, r, i, s) for q, t in asked for r, (i, s) in enumerate(ranked(docs, t, 7), start=1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_ranked_search_of_and_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert blocked_ranking.rank_documents(docs, items.limit(0)).count() == 0
    assert blocked_ranking.rank_documents(docs.limit(0), items).count() == 0
    assert [r.item_id for r in blocked_ranking.rank_documents(docs, items).collect()] == ["x"]


def test_cells_are_visited_by_a_bound_that_holds():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-300, 300, (500, 9))
    index = hard_negatives.MultiIndex(np.arange(500), np.zeros(500, dtype=int), vectors)
    query = rng.integers(-300, 300, 9)
    seen, last = 0, math.inf
    for bound, members in index.cells(query):
        assert bound <= last
        last = bound
        seen += members.stop - members.start
        assert (index.vectors[members] @ query <= bound).all()
    assert seen == 500


@pytest.mark.parametrize("block", [8_192, 40])
def test_hard_negatives_equal_full_scoring(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block // 4)
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 3), [rng.randint(-6, 9) for _ in range(6)]) for i in range(250)]
    rows += [(250 + i, 1, [5, 5, 5, 5, 5, 5]) for i in range(40)]  # many equal vectors
    odd = [(900, None, [1] * 6), (901, 2, None), (902, 2, [1, None]), (None, 2, [1] * 6), rows[3]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd],
                                  "vec_id long, label int, vector array<long>, score string").repartition(3)
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 10 = 0 OR label IS NULL"), 3, 4)
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    want = []
    for a in rows[::10]:
        others = sorted(((-score(a, b), b[0], b[1]) for b in rows if b is not a))
        for s, p, _ in [o for o in others if o[2] == a[1]][:3]:
            fits = [o for o in others if o[2] != a[1] and -30 * s <= -100 * o[0] <= -90 * s][:4]
            want += [(a[0], p, r, o[1], -s, -o[0]) for r, o in enumerate(fits, start=1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives.mine_hard_negatives(table.limit(0), table).count() == 0


PARTS = ["<", "[", "\\", "<|im_start|>", "<|im_end|>", "|im_end|>", "</s>", "/s>", "[INST]", " ok", "\n",
         "<<SYS>>", "SYS>>", "é", "😀", "$0"]


def test_chat_examples_read_back_exactly(spark):
    rng = random.Random(2)
    said = lambda: rng.choice([None, "", "".join(rng.choices(PARTS, k=rng.randint(1, 12)))])
    rows = [(c, t, rng.choice(["user", "assistant", "a\nb <s>", None]), said(), "x")
            for c in range(200) for t in range(rng.randint(1, 6))]
    rows += [(500, 0, "user", "long " * 50_000, "x"), (500, 1, "assistant", "yes", "x")]
    table = spark.createDataFrame(
        rows + [(None, 0, "user", "of no conversation", "x")],
        "conv_id long, turn int, role string, text string, said string").repartition(3)
    found = chat_format.format_conversations(table).select(
        "*", chat_format.read_turns(F.col("text")).alias("turns"),
        chat_format.read_reply(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("reply"))
    whole, ends = {}, {}
    for c, _, role, text, _ in rows:
        whole.setdefault(c, []).append((role or "", text or ""))
    for r in found.collect():
        turns = [tuple(t) for t in r.turns]
        assert turns == whole[r.conv_id][:r.n_turns]
        assert r.reply == (turns[-1][1] if turns[-1][0] == "assistant" else None)
        ends.setdefault(r.conv_id, []).append(r.n_turns)
    for c, turns in whole.items():
        assert sorted(ends[c]) == [i for i, (role, _) in enumerate(turns, start=1)
                                   if role == "assistant" or i == len(turns)]


def test_repeated_and_unordered_turns(spark):
    rows = [(1, None, "user", "b"), (1, 2, "assistant", "y"), (1, 1, "user", "a"), (1, 1, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    example = chat_format.format_conversations(table).select(chat_format.read_turns(F.col("text")).alias("t"))
    assert [t.text for t in example.first().t] == ["b", "a", "a", "y"]
    digest = queries.conversation_digests(table).first()
    assert (digest.n_turns, digest.loss_chars) == (4, 1)
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_pipeline_keeps_columns_of_any_name(spark):
    """Columns named like the operators' own, and repeated rows, pass through every stage."""
    rng = random.Random(7)
    words = {"aa": ["lorem", "tolem", "remo", "olem", "melor"], "bb": ["skja", "jask", "ksaj", "asjk", "jaks"]}
    rows = []
    for i in range(80):
        lang = "ab"[i % 2] * 2
        text = " ".join("".join(rng.choices(words[lang], k=2)) for _ in range(60))
        rows.append((i, text, lang, len(text), f"q{i}", f"l{i}", f"d{i}", i, "mine"))
    rows += [rows[0], rows[0], (90, "too short", "aa", 9, "q", "l", "d", 0, "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, quality string, "
                                       "language string, dropped string, n_lines int, others string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        found = {tuple(r) for r in kept.collect()}
        assert found and found <= set(rows), name
        assert name != "quality rules" or 90 not in {r[0] for r in found}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id").distinct().count() == 81
