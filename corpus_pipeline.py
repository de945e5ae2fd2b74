"""From raw documents to token ids: the stages that turn a crawl into training data.

Each stage takes ``(spark, docs, sf_dir)``; all but the last return the columns of ``documents``. ``sf_dir`` is
the folder that also holds the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.llm import bpe, decontaminate, near_duplicates, quality_classifier, secrets
from fourfold.sources.workspace import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps."""
    ratings = quality_classifier.grades_of_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    graded = quality_classifier.grade(docs, quality_classifier.fit_grades(docs, ratings), out="_quality")
    return graded.where("_quality.kept").select(docs.columns)


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as keep it apart from the columns of ``docs``."""
    while name in docs.columns:
        name = "_" + name
    return name


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the lowest id, of each class of near duplicates; what counts is the text.

    So repeated rows and copies without an id go too, and different texts that share an id both stay. Texts
    without words are copies only if they have the same id.
    """
    words = F.coalesce(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.lit(False))
    key, row = _free_name(docs, "_key"), _free_name(docs, "_row")
    text_key = F.when(words, F.xxhash64("text")).otherwise(F.xxhash64("text", "doc_id"))
    lowest = [F.col("doc_id").isNull(), F.col("doc_id")]
    folder = new_folder(spark, "distinct-texts")
    (docs.withColumn(key, text_key).groupBy(key).agg(F.min_by(F.struct(*docs.columns), F.struct(*lowest)).alias(row))
     .select(key, f"{row}.*").write.parquet(folder))
    texts = spark.read.parquet(folder)
    classes = near_duplicates.group_near_duplicates(texts, key).join(texts.select(key, "doc_id"), key)
    first = classes.groupBy("class_id").agg(F.min_by(key, F.struct(*lowest, key)).alias(key))
    return texts.join(first, key, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a benchmark passage; what counts is the text, so rows without an id are judged too."""
    key = _free_name(docs, "_key")
    keyed = docs.withColumn(key, F.md5("text"))
    found = decontaminate.find_contamination(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=(key,))
    return keyed.join(found.where("contaminated").select(key).distinct(), key, "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by their kind."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their packed token ids in ``ids`` and their number in ``n_tokens``."""
    coded = bpe.encode(docs, bpe.read_vocabulary(bpe.default_vocabulary()))
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored in the shared work folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
