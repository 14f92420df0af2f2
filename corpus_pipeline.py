"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that go on;
the last one returns pieces of token sequences. ``run`` writes every stage's
result as Parquet and reads it back as the next stage's input, so a lost
executor never repeats an earlier stage. Further columns of the documents come
through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixmodel.llm.language_id import identify_languages, learn_dictionaries
from mixmodel.llm.line_dedup import drop_common_lines
from mixmodel.llm.ngram_join import similar_documents
from mixmodel.llm.packing import pack_documents
from mixmodel.llm.quality_rules import apply_policy, quality_ledger
from mixmodel.llm.queries import tokenizer_file
from mixmodel.session import scratch_path


def _set_aside(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, where no operator's own columns meet them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("others"), "text")


def _brought_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col("text") if c == "text" else F.col(f"others.`{c}`").alias(c) for c in columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    ledger = quality_ledger(_set_aside(docs))
    return _brought_back(ledger.where(apply_policy(ledger, "prose-1")), docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    found = identify_languages(_set_aside(docs), learn_dictionaries(docs))
    return _brought_back(found.where("language.accepted"), docs.columns)


def remove_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each line that ten or more documents share stays only in the one with the smallest id;
    documents that this empties go. So one of many copies keeps its text. Documents without
    an id are told apart by their text."""
    keyed = _set_aside(docs).withColumn("key", F.coalesce("others.doc_id", F.xxhash64("text")))
    kept = drop_common_lines(keyed, min_docs=10, id_col="key", keep_first=True)
    whole = _brought_back(kept.where("n_dropped = 0 OR length(btrim(text)) > 0"), docs.columns)
    return whole.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar documents, and every
    document without an id. Rows that repeat an id are one document and stay together."""
    first = similar_documents(docs, n=5, percent=75).where("doc_id = component_id").select("doc_id")
    named = docs.join(first, "doc_id", "left_semi").select(*docs.columns)
    return named.unionByName(docs.where("doc_id IS NULL"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents placed in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("language", keep_known_languages),
    ("common lines", remove_common_lines),
    ("similar documents", keep_one_of_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
