"""Expected quality grades of documents, learned from graded ratings.

Texts are seen as hashed words and as coarse shares of capitals, symbols, bars and words that repeat at once. One
weight for each feature and ordered thresholds between the grades (cumulative-link regression) give the
expected grade and the chance of the highest one, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fourfold.llm.ordinal import BITS, OrdinalModel, fit
from fourfold.llm.words import WordHasher, mix

#: Ratings that a model is fitted on at most: those of the documents whose ids have the lowest hashes.
MOST_RATED = 12_000
#: A document is kept when the chance of the highest grade is at least this.
KEEP_FROM = 0.5

_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#*$%&<>@^~="


def text_features(data: bytes, hasher: WordHasher) -> np.ndarray:
    """The distinct feature numbers of a text."""
    hashes = hasher.words(data)[0]
    size = max(1, len(data))
    words = np.unique(hashes)
    near = sum(int((hashes[k:] == hashes[:-k]).sum()) for k in (1, 2, 3)) / max(1, len(hashes))
    shares = ((size - len(data.translate(None, _CAPITALS))) / size, (size - len(data.translate(None, _SYMBOLS))) / size,
              data.count(b"|") / size, data.count(b"!") / size, min(1.0, near))
    # A share has one feature for each of a few levels that it reaches; levels double from one to the next but one.
    coarse = np.array([16 * i + k for i, s in enumerate(shares) for k in range(int(np.log2(1 + 200 * s) * 2) + 1)], np.uint64)
    return np.unique(np.concatenate([words, mix(coarse + np.uint64(1))]) >> np.uint64(64 - BITS)).astype(np.int32)


def fit_grades(docs: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text", most: int = MOST_RATED) -> OrdinalModel:
    """A model from ``ratings`` (``doc_id`` and a whole ``grade`` from 0 on) of at most ``most`` documents.

    Ratings without a grade or document are left out. Only feature numbers of the rated documents reach the driver.
    """
    chosen = (ratings.where("grade IS NOT NULL").select(F.col(doc_id).alias("_id"), F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("_id"), "_id", "grade").limit(most))

    @arrow_udf("array<int>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in batches:
            yield pa.array([text_features((t or "").encode(), hasher) for t in batch.to_pylist()], pa.list_(pa.int32()))

    rated = docs.select(F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{text}`").alias("_text")).join(F.broadcast(chosen), "_id")
    rows = rated.select("grade", features("_text").alias("features")).toArrow()
    return fit([x.values.to_numpy() for x in rows["features"]], rows["grade"].to_numpy().astype(np.int64))


def grade(docs: DataFrame, model: OrdinalModel, text: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` with the struct ``out``: ``expected_grade``, ``p_top`` (the chance of the highest grade) and ``kept``.

    A null text counts as empty. A column named ``out`` is replaced; nothing is shuffled.
    """
    kind = pa.struct([("expected_grade", pa.float64()), ("p_top", pa.float64()), ("kept", pa.bool_())])

    @arrow_udf("struct<expected_grade:double,p_top:double,kept:boolean>")
    def graded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in batches:
            tails = [model.tails(text_features((t or "").encode(), hasher)) for t in batch.to_pylist()]
            yield pa.array([{"expected_grade": float(x.sum()), "p_top": float(x[-1]), "kept": bool(x[-1] >= KEEP_FROM)}
                            for x in tails], kind)

    return docs.withColumn(out, graded(F.col(f"`{text}`")))


def grades_of_labels(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for toxic documents, 1 for others of low quality, 2 for good ones."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_grades(docs, grades_of_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    return grade(docs, model).select("doc_id", "quality.*")
