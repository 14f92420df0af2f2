"""Language identification by compression.

Each language gets a raw-content Zstandard dictionary made of a few excerpts. A
text is compressed with every dictionary; the language whose dictionary makes
it smallest is the answer, and the relative gap to the next one is the score.
Narrow gaps are rejected. Long texts are compressed in slices, so that the
dictionary and not the text itself explains each of them.

The dictionaries come from a bounded sample of the labelled rows: the
``EXCERPTS`` documents of each language with the smallest hash of their id.
Defined results: a text that is null or has no letter is ``und`` with score 0 and
not accepted; ties go to the first language by name.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixmodel.session import ship_package

EXCERPTS, EXCERPT_CHARS = 48, 2000
SLICE_BYTES = 16_384
LEVEL = 9
#: Below this score a prediction is rejected.
MIN_SCORE = 0.002
UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> dict[str, bytes]:
    """Dictionary content per language. Null texts and languages are left out."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "excerpt")
    rows = (labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
            .select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"),
                    F.substring(text_col, 1, EXCERPT_CHARS).alias("excerpt"))
            .withColumn("k", F.row_number().over(order)).where(F.col("k") <= EXCERPTS)
            .orderBy("lang", "k").collect())
    out: dict[str, list[str]] = {}
    for row in rows:
        out.setdefault(row.lang, []).append(row.excerpt)
    return {lang: "\n".join(parts).encode() for lang, parts in out.items()}


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard as zs

        self._languages = sorted(dictionaries)
        self._compress = []
        for lang in self._languages:
            own = zs.ZstdCompressionDict(dictionaries[lang], dict_type=zs.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=LEVEL)
            self._compress.append(zs.ZstdCompressor(
                level=LEVEL, dict_data=own, write_content_size=False, write_dict_id=False).compress)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self._languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.encode()
        slices = [data[i:i + SLICE_BYTES] for i in range(0, len(data), SLICE_BYTES)]
        sizes = [sum(len(compress(s)) for s in slices) for compress in self._compress]
        best = min(sizes)
        lang = self._languages[sizes.index(best)]
        sizes.remove(best)
        return lang, 1 - best / min(sizes) if sizes else 1.0


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_score: float = MIN_SCORE,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language``: ``pred``, ``score`` (0 to 1) and ``accepted``.
    A column of that name is replaced; repeated rows give repeated results."""
    ship_package(docs.sparkSession)
    docs = docs.drop("language")
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    at = docs.columns.index(text_col)
    kind = pa.struct([("pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    def run(batches):
        classifier = Classifier(shared.value)
        for batch in batches:
            found = [classifier.predict(t.as_py()) for t in batch.column(at)]
            column = pa.array([{"pred": p, "score": s, "accepted": p != UNKNOWN and s >= min_score}
                               for p, s in found], kind)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, column], names=[*batch.schema.names, "language"])

    schema = docs.select("*", F.lit(None).cast(
        "struct<pred:string,score:double,accepted:boolean>").alias("language")).schema
    return docs.mapInArrow(run, schema)
