"""Operators of the corpus package on small invented rows, against plain restatements."""

import functools
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mixmodel.llm import (byte_bpe, chunk_cache, context_tree, cuckoo, impact_index, language_id,
                          library_bpe, license_scan, line_dedup, ngram_join, packing, quality_rules,
                          record_files)
from mixmodel.session import scratch_path

ODD_TEXTS = [None, "", " ", "one", "\n\n", "a  b\n c", "don't 'sabc 12'll", "É\u0085é\x1c x",
             "word " * 3000, "x" * 4000, "<|endoftext|> !!", "same text of six words here",
             "same text of six words here"]


def folder_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts):
    """Rows with columns that clash with names used inside the operators."""
    return spark.createDataFrame(
        [(i, t, "x", None) for i, t in enumerate(texts)],
        "doc_id long, text string, words string, quality string").repartition(3)


def mixed_text(rng):
    parts = ["a", "the", "'s", "'", " ", "  ", "\n", "\t", "é", "中文", "😀", "1", "23", "!", "\u0085", " '"]
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))


def repeated_words(words, n=5):
    at = Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return len({i + k for i in range(len(words) - n + 1) if at[tuple(words[i:i + n])] > 1 for k in range(n)})


def test_quality_measurements(spark):
    texts = ODD_TEXTS + ["a b c d e f a b c d e x a b c d e", "line one\nline one\nother # $"]
    ledger = quality_rules.quality_ledger(table(spark, texts))
    assert ledger.columns == ["doc_id", "text", "words", "quality"]
    for row in ledger.collect():
        words = (row.text or "").encode().split()
        lines = [x for x in (row.text or "").split("\n") if x.encode().split()]
        q = row.quality
        assert (q.n_words, q.n_repeat_words) == (len(words), repeated_words(words)), row.text
        assert q.word_chars == sum(len(w.decode()) for w in words)
        assert q.n_dup_lines == len(lines) - len(set(lines))
        assert bool(q.failed_rules & 1) == (len(words) < 10)


def test_ablation_counts_lone_failures(spark):
    good = "these are twelve quite ordinary words in one plain and harmless sentence"
    ledger = quality_rules.quality_ledger(table(spark, [good, "too short", "#$ " * 9 + good]))
    found = {r.rule: r for r in quality_rules.policy_ablation(ledger, "prose-1").collect()}
    assert found["few_words"].n_failed_alone == 1 and found["few_words"].n_kept_without == 2
    assert ledger.where(quality_rules.apply_policy(ledger, "prose-1")).count() == 1


def test_segment_tree_bpe_equals_the_library():
    import tiktoken

    ranks = byte_bpe.read_ranks(folder_file("byte_bpe_multi_50k.tiktoken"))
    own = byte_bpe.ByteBpe(ranks)
    known = tiktoken.Encoding("own", pat_str=chunk_cache.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + [mixed_text(rng) for _ in range(2000)]
    ids = own.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [known.encode_ordinary(t) for t in texts]
    assert own.decode(ids).to_pylist() == [t.encode() for t in texts]


def test_library_encoder_equals_whole_text_encoding():
    from tokenizers import Tokenizer

    path = folder_file("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    rng = random.Random(2)
    texts = [t or "" for t in ODD_TEXTS] + [mixed_text(rng) for _ in range(2000)]
    ids = library_bpe.library_encoder(path).encode(texts)
    for text, own in zip(texts, ids):
        assert np.frombuffer(own, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids, text


def test_context_tree_is_a_distribution_and_prefers_its_language(spark):
    docs = table(spark, ["the cat sat on the mat"] * 20 + ["the dog", None, "zq xj"])
    learn = F.col("doc_id") < 20
    rows = {r.doc_id: r for r in context_tree.score_documents(docs, learn).collect()}
    assert len(rows) == 23 and rows[0].train_tokens == 140
    floor = 140 + 0.1 * 7
    expected = 2 * np.log10(40.1 / floor) + 4 * np.log10(20.1 / floor) + np.log10(20.1 / floor)
    assert rows[0].base_score == pytest.approx(expected)
    assert (rows[22].n_tokens, rows[22].n_known, rows[21].n_tokens) == (3, 1, 1)
    assert rows[20].score / 8 > rows[22].score / 6
    assert rows[20].bits_per_byte == pytest.approx(-rows[20].score * np.log2(10) / 8)
    counts = context_tree.corpus_counts(docs, learn).where("gram is not null")
    contexts = counts.select(F.shiftright("gram", 8).alias("context")).distinct()
    every_byte = contexts.select(F.explode(F.sequence(F.lit(0), F.lit(255))).alias("byte"), "context").select(
        F.lit(None).cast("binary").alias("word"), F.expr("context * 256 + byte").alias("gram"), F.lit(0).alias("n"))
    whole = counts.unionAll(every_byte).groupBy("word", "gram").agg(F.sum("n").alias("n"))
    sums = context_tree.learn_tree(whole).groupBy(F.shiftright("gram", 8)).agg(F.sum(F.pow(F.lit(10.0), "log10")))
    assert np.allclose([r[1] for r in sums.collect()], 1)


def weighted_log10(training, text, depth=5, min_count=2):
    """A text's log10 probability, straight from the definition of the context tree."""
    edge = b"\xff" * depth

    def places(t):
        t = edge + t.encode().lower() + b"\xff"
        return [(t[i - depth:i][::-1], format(t[i], "08b")) for i in range(depth, len(t))]

    seen = [p for t in training for p in places(t)]
    follow = lambda context, bits, at: [b[len(bits)] for c, b in at if c.startswith(context) and b.startswith(bits)]
    evidence = lambda f: (math.lgamma(f.count("0") + 0.5) + math.lgamma(f.count("1") + 0.5)
                          - math.log(math.pi) - math.lgamma(len(f) + 1))
    estimate = lambda f, bit: (f.count(bit) + 0.5) / (len(f) + 1)

    @functools.cache
    def node(context, bits):
        """Own evidence, weighted evidence, what followed here and in rarer longer contexts."""
        at = [(c, b) for c, b in seen if c.startswith(context)]
        own = follow(context, bits, at)
        if len(context) == depth:
            return evidence(own), evidence(own), own, []
        longer = Counter(c[:len(context) + 1] for c, _ in at)
        rest = [f for c, n in longer.items() if n < min_count for f in follow(c, bits, at)]
        below = evidence(rest) + sum(node(c, bits)[1] for c, n in longer.items() if n >= min_count)
        return evidence(own), np.logaddexp(evidence(own), below) - math.log(2), own, rest

    def probability(context, bits, bit, length=0):
        own, weighted, follows, rest = node(context[:length], bits)
        if length == depth:
            return estimate(follows, bit)
        stay = math.exp(own - weighted) / 2
        if sum(c.startswith(context[:length + 1]) for c, _ in seen) >= min_count:
            deeper = probability(context, bits, bit, length + 1)
        else:
            deeper = estimate(rest or follows, bit)
        return stay * estimate(follows, bit) + (1 - stay) * deeper

    return sum(math.log10(probability(c, b[:i], b[i])) for c, b in places(text) for i in range(8))


@pytest.mark.parametrize("share", [2**23, 8])
def test_context_tree_equals_its_definition(spark, monkeypatch, share):
    monkeypatch.setattr(context_tree, "FREQUENT_GRAM_SHARE", share)  # 8: most bytes meet the tree in a join
    texts = ["The cat sat", "the mat\nthe hat", "", "zé zé  cat", "a cat's hat sat", "zebra é", None, "the mat"]
    docs = table(spark, texts)
    found = {r.doc_id: r.score for r in context_tree.score_documents(docs, F.col("doc_id") < 4).collect()}
    for i, text in enumerate(texts):
        assert found[i] == pytest.approx(weighted_log10(texts[:4], text or "")), text


def test_repeated_rows_are_scored_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (2, "c")],
                                 "doc_id long, text string")
    rows = context_tree.score_documents(docs, F.col("doc_id") == 1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in rows) == [
        (0, 1, 1), (0, 3, 3), (1, 3, 3), (1, 3, 3), (2, 2, 1)]
    nothing_learnt = context_tree.score_documents(docs, F.lit(False)).collect()
    assert [r.bits_per_byte for r in nothing_learnt] == pytest.approx([8] * 5)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-40, 40, (400, 6)).tolist() + [[1, 2], [0] * 6, [0] * 6, None, [1, None]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    found = impact_index.top_k(df, df.where("vec_id % 50 = 0"), 5).collect()
    full = {i: np.array((v + [0] * 6)[:6]) for i, v in enumerate(vectors) if v and None not in v}
    expected = []
    for q in range(0, 401, 50):
        best = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_common_lines_go_and_come_back(spark):
    texts = ["Shared LINE \nown %d\nshared line" % i for i in range(4)] + [None, "", "alone"]
    docs = table(spark, texts)
    kept = {r.doc_id: r for r in line_dedup.drop_common_lines(docs, min_docs=4).collect()}
    assert [kept[i].text for i in range(7)] == ["own 0", "own 1", "own 2", "own 3", "", "", "alone"]
    assert (kept[0].n_lines, kept[0].n_dropped, kept[5].n_lines) == (3, 2, 1)
    lines = line_dedup.document_lines(docs)
    index = line_dedup.build_index(lines, 4)
    less = line_dedup.update_index(index, lines.where("id = 0"), remove=True)
    assert line_dedup.common_lines(lines, less).count() == 0
    again = line_dedup.update_index(less, lines.where("id = 0"))
    assert line_dedup.common_lines(lines, again).count() == 4


def test_one_of_many_copies_keeps_its_text(spark):
    copied = "a text with\nmany copies"
    docs = table(spark, ["own line\nmany copies", *[copied] * 12, "alone"]).withColumn("n_chars", F.lit(0))
    kept = {r.doc_id: r.text for r in corpus_pipeline.remove_common_lines(spark, docs, "").collect()}
    assert kept == {0: "own line\nmany copies", 1: "a text with", 13: "alone"}


def test_documents_without_an_id_stay(spark):
    rows = [(i, f"shared\nown line {i}", 0) for i in range(10)] + [
        (None, "first\nshared", 0), (None, "shared\nsecond", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.remove_common_lines(spark, docs, "").where("doc_id IS NULL").collect()
    assert {r.text.replace("shared", "").strip() for r in kept} == {"first", "second"}
    kept = corpus_pipeline.keep_one_of_copies(spark, docs, "").where("doc_id IS NULL").collect()
    assert sorted(r.text for r in kept) == ["first\nshared", "shared\nsecond"]


def test_cuckoo_filter_keeps_its_keys():
    keys = [hashlib.md5(b"%d" % i).digest() for i in range(3000)]
    own = cuckoo.CuckooFilter.of(keys[:2000])
    assert own.contains(keys[:2000]).all() and own.contains(keys[2000:]).mean() < 0.01
    for key in keys[:1000]:
        own.delete(key)
    assert own.contains(keys[1000:2000]).all() and own.contains(keys[:1000]).mean() < 0.01


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + [" ".join(rng.choice(["tree", "house.", "runs"]) for _ in range(rng.randint(1, 900)))
                         for _ in range(60)]
    path = folder_file("byte_bpe_50k.json")
    pieces = packing.pack_documents(table(spark, texts), path).collect()
    encoded = library_bpe.library_encoder(path).encode([t or "" for t in texts])
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for i, ids in enumerate(encoded):
        own = sorted(documents[i], key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids + bytes(4)
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        assert own[0].doc_tokens == len(ids) // 4 + 1
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        size = sum(p.length for p in own)
        assert size <= 1024
        padding += 1024 - size
    assert padding < 0.1 * sum(p.length for p in pieces)  # three small partitions end early


def test_cheapest_cuts_equal_all_ways_to_cut():
    rng = np.random.default_rng(5)
    for _ in range(200):
        position = np.unique(np.concatenate([[0], rng.integers(1, 40, 9), np.arange(7, 40, 7)]))
        fee = rng.integers(0, 5, len(position))
        cost = [0]
        for j in range(1, len(position)):
            gaps = [(int(position[j] - position[i]), cost[i]) for i in range(j)]
            cost.append(fee[j] + min(c + 16 - g for g, c in gaps if g <= 16))
        cuts = packing.choose_cuts(position, fee, 16)
        assert sum(fee[cuts]) + sum(16 - np.diff(position[[0, *cuts]])) == cost[-1]


def test_records_come_back_in_order(spark):
    path = scratch_path(spark, "records-test")
    tokenizer = folder_file("byte_bpe_50k.json")
    record_files.write_records(table(spark, ODD_TEXTS), path, tokenizer, end_id=2)
    rows = sorted(record_files.read_records(spark, path).collect())
    encoded = library_bpe.library_encoder(tokenizer).encode([t or "" for t in ODD_TEXTS])
    expected = [ids + (2).to_bytes(4, "little") for ids in encoded]
    assert [bytes(r.ids) for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *[len(x) // 4 for x in expected]])[:-1].tolist()


def test_damaged_record_is_refused():
    import io

    data = bytearray(record_files.frame(b"payload"))
    assert record_files.read_record(io.BytesIO(data)) == b"payload"
    data[14] ^= 1
    with pytest.raises(ValueError):
        record_files.read_record(io.BytesIO(data))
    assert record_files.masked_crc(b"payload") != zlib.crc32(b"payload")


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    words = {"aa": ["lorem", "tolem", "remo", "olem"], "bb": ["skja", "jask", "ksaj", "asjk"]}
    rows = [(i, " ".join(rng.choice(words[k]) for _ in range(40)), k)
            for i, k in enumerate(["aa", "bb"] * 30)] + [(60, None, "aa"), (61, "12 !", "bb"), (62, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learnt = language_id.learn_dictionaries(docs.where("doc_id < 30"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, learnt).collect()}
    assert all(found[i].language.pred == found[i].lang for i in range(30, 60))
    assert all(found[i].language.pred == "und" and not found[i].language.accepted for i in (60, 61, 62))


def test_license_detections(spark):
    texts = ["Licensed under CC BY-NC 4.0. All rights reserved, all RIGHTS reserved", None, "", "é!",
             "This work is licensed under the GNU General Public License, version 3. CC BY, cc by",
             "mit License", "damit"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert [rows[i].n_words for i in range(7)] == [13, 0, 0, 1, 16, 2, 1]
    assert sorted((b.first, b.label) for b in rows[0].base) == [(2, "cc-by"), (7, "reserved"), (10, "reserved")]
    assert sorted((b.first, b.label) for b in rows[4].base) == [(7, "gpl"), (12, "cc-by"), (14, "cc-by")]
    assert [(d.label, d.first, d.stop) for d in rows[4].detections] == [("gpl-3.0", 2, 12)]
    assert [d.label for d in rows[5].detections] == ["mit"] and not rows[6].detections


def test_license_tags_and_texts_without_a_name(spark):
    tags = {"MIT": ["mit"], "ISC": ["isc"], "MPL-2.0": ["mpl-2.0"], "LGPL-2.1-or-later": ["lgpl-2.1"],
            "AGPL-3.0": ["agpl-3.0"], "EPL-2.0": ["epl-2.0"], "Zlib": ["zlib"], "MIT-0": ["mit-0"],
            "GPL-2.0+": ["gpl-2.0"], "Apache-2.0 OR MIT": ["apache-2.0", "mit"],
            "(LGPL-2.1-or-later AND BSD-3-Clause)": ["bsd-3-clause", "lgpl-2.1"], "Other": []}
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": ["bsl-1.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that": ["isc"],
        "Redistribution and use in source and binary forms, with or without modification, are permitted. "
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products": ["bsd", "bsd-3-clause"]}
    expected = {f"// SPDX-License-Identifier: {tag}\nimport os and zlib": v for tag, v in tags.items()} | texts
    rows = license_scan.scan_licenses(table(spark, list(expected))).collect()
    found = {r.doc_id: sorted(d.label for d in r.detections) for r in rows}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def brute_components(texts, n=5, percent=75):
    sets, parent = [], list(range(len(texts)))
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    return [(i, len(s), top(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("block", [4096, 5])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(7)
    texts = list(ODD_TEXTS)
    for _ in range(6):
        base = [rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(rng.randint(4, 90))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "new%d" % rng.randint(0, 9)
            texts.append(" ".join(copy))
    found = ngram_join.similar_documents(table(spark, texts)).collect()
    assert sorted(map(tuple, found)) == brute_components(texts)


def test_ids_with_a_common_remainder_spread_over_blocks():
    counts = Counter(ngram_join.block_of(i, 3) for i in range(0, 9000, 3))
    assert len(counts) == 3 and max(counts.values()) < 1200


def test_empty_tables(spark):
    empty = table(spark, ["x"]).where("doc_id < 0")
    assert quality_rules.quality_ledger(empty).count() == 0
    assert line_dedup.drop_common_lines(empty).count() == 0
    assert ngram_join.similar_documents(empty).count() == 0
    assert context_tree.score_documents(empty, F.lit(True)).count() == 0
    assert packing.pack_documents(empty, folder_file("byte_bpe_50k.json")).count() == 0
    assert language_id.identify_languages(empty, language_id.learn_dictionaries(
        empty.withColumn("lang", F.lit(None).cast("string")))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert impact_index.top_k(vectors, vectors, 5).count() == 0
