"""Jobs over the ``documents`` and ``embeddings`` tables of a data folder.

Each applies one operator of this package with its production settings to the
whole table and reduces the operator's output (texts, ids, detections) to counts
and checksums per document. Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixmodel.llm.blocked_ranking import rank_documents
from mixmodel.llm.byte_bpe import encode_documents
from mixmodel.llm.chat_format import format_conversations, read_reply, read_turns
from mixmodel.llm.context_tree import score_documents as score_by_contexts
from mixmodel.llm.hard_negatives import mine_hard_negatives
from mixmodel.llm.impact_index import top_k
from mixmodel.llm.language_id import identify_languages, learn_dictionaries
from mixmodel.llm.license_scan import scan_licenses
from mixmodel.llm.line_dedup import drop_common_lines
from mixmodel.llm.ngram_join import similar_documents
from mixmodel.llm.packing import pack_documents
from mixmodel.llm.quality_rules import apply_policy, quality_ledger
from mixmodel.llm.record_files import read_records, write_records
from mixmodel.session import scratch_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_ledger(documents(spark, data_dir).select("doc_id", "text"))
    return ledger.select(
        "doc_id", *[f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~apply_policy(ledger, "length-and-repetition-1")).alias("base_failed"),
        apply_policy(ledger, "prose-1").alias("kept"), "quality.failed_rules")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them is held out of training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scores = score_by_contexts(docs, _fold(10) != 0)
    return scores.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")


def document_bpe_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of the ids and of the text that they decode to."""
    coded = encode_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def whole_number_vectors(rows: DataFrame) -> DataFrame:
    """Embeddings with every component in steps of 1/256, as ``vector``; rows with a null or
    non-finite component are left out."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(finite).withColumn(
        "vector", F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))).drop("embedding")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    vectors = whole_number_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after the loss of the lines that ten or more documents share."""
    kept = drop_common_lines(documents(spark, data_dir).select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    pieces = pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of learning."""
    docs = documents(spark, data_dir)
    dictionaries = learn_dictionaries(docs.where(_fold(5) != 0))
    found = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"),
                        F.col("language.pred").alias("lang_pred"), "language.score", "language.accepted")


def document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written to record files and read back from them."""
    path = scratch_path(spark, "token-records")
    write_records(documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_records(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document and the places of the base phrases."""
    found = scan_licenses(documents(spark, data_dir))
    first = F.transform("base", lambda x: x["first"].cast("long"))
    base = F.transform("base", lambda x: x["label"])
    own = F.transform("detections", lambda x: x["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    confidence = F.array_max(F.transform("detections", lambda x: x["confidence"]))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, own)).alias("labels"),
        F.coalesce(confidence, F.when(F.size("base") > 0, 0.5), F.lit(0.0)).alias("score"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document under links between similar word 5-gram sets."""
    return similar_documents(documents(spark, data_dir), n=5, percent=75)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Ten hard negatives for each of five positives of every hundredth embedding."""
    vectors = whole_number_vectors(embeddings)
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of each conversation's turns and trained replies, read back from its examples."""
    examples = format_conversations(turns)
    reply = F.struct("n_turns", read_reply(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("reply"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("loss_start").isNotNull(), reply))).alias("replies"))
    said = read.select("conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"),
                       F.array_join("replies.reply", "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
