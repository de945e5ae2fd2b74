"""Ranked full-text search over transcription records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.operators.common import isin_or_all, where_all
from fourfold.sources.workspace import checkpointed

#: A word, and what stands between words.
_WORD, _BETWEEN = r"[\p{L}\p{M}\p{Nd}]+", r"[^\p{L}\p{M}\p{Nd}]+"
SEARCHES = ("chest pain", "knee replacement", "Ménière tinnitus")


def words_of(text: Column) -> Column:
    """The words of a text in lower case, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def marked(text: Column, words: Column) -> Column:
    """``text`` with ``<mark>`` and ``</mark>`` around each of ``words``."""
    parts = F.regexp_extract_all(text, F.lit(f"{_WORD}|{_BETWEEN}"), F.lit(0))
    return F.array_join(F.transform(parts, lambda p: F.when(F.array_contains(words, F.lower(p)), F.concat(
        F.lit("<mark>"), p, F.lit("</mark>"))).otherwise(p)), "")


def fulltext_search(r: DataFrame, searches: Sequence[str] = SEARCHES, specialties: Sequence[str] | None = None,
                    k: int = 20) -> DataFrame:
    """For each search the ``k`` records that match its words best, with these words marked in the text.

    A word counts more the fewer records have it, and the more often a record uses it for its length. Only the
    number of words and of each searched word are kept of a record to rank it; the texts are read again for the results.
    """
    spark = r.sparkSession
    asked = spark.createDataFrame([(s,) for s in searches], "search string")
    asked = asked.select("search", F.array_distinct(words_of(F.col("search"))).alias("words")).collect()
    terms = sorted({w for row in asked for w in row.words})

    def uses(term: str) -> Column:
        return F.size(F.filter("_w", lambda w: w == term))

    texts = r.where(F.col("transcription").isNotNull())
    # Copies of a record have the same counts.
    counted = (texts.withColumn("_w", words_of(F.col("transcription")))
               .select("serial_no", "medical_specialty", F.size("_w").alias("length"),
                       F.array(*map(uses, terms)).cast("array<int>").alias("uses"))
               .dropDuplicates(["serial_no"]))
    counted = checkpointed(counted)
    n, mean, *having = counted.agg(F.count(F.lit(1)), F.avg("length"),
                                   *[F.count_if(F.get("uses", F.lit(i)) > 0) for i in range(len(terms))]).first()
    place = {t: i for i, t in enumerate(terms)}

    def score(words: Sequence[str]) -> Column:
        def weight(word: str) -> Column:
            uses, records = F.get("uses", F.lit(place[word])), having[place[word]]
            rarity = F.log(F.lit(1 + (n - records + 0.5) / (records + 0.5)))
            return rarity * 2.2 * uses / (uses + 0.3 + 0.9 * F.col("length") / F.lit(mean))
        return F.round(reduce(lambda a, b: a + b, map(weight, words)), 6)

    hits = where_all(counted, isin_or_all(F.col("medical_specialty"), specialties))
    scores = [F.struct(F.lit(row.search).alias("search"), F.array(*map(F.lit, row.words)).alias("words"), score(row.words).alias("score"))
              for row in asked if row.words and n]
    if not scores:
        return spark.createDataFrame([], "search string, rank int, serial_no long, medical_specialty string, score double, highlighted string")
    best = Window.partitionBy("search").orderBy(F.col("score").desc(), "serial_no")
    top = (hits.select("serial_no", F.inline(F.array(*scores))).where("score > 0")
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    # At most k rows for each search.
    return (texts.join(F.broadcast(top), "serial_no").dropDuplicates(["search", "rank"])
            .select("search", "rank", "serial_no", "medical_specialty", "score", marked(F.col("transcription"), F.col("words")).alias("highlighted")))
