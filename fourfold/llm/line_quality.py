"""Line-first cleaning: bad lines go first, then documents that lost too much text with them.

A line fails when it is a short piece without an end mark (a menu entry or a caption), a row of
entries between bars, mostly symbols, all capitals, or a known notice such as a licence line. Beside
the lines, a document fails by itself when it has too few words or mostly repeats itself. All of it
is built-in SQL functions over one row, so nothing is shuffled and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words, as characters and as a character class.
SPACE, SPACE_CLASS = " \t\n\x0b\f\r", r"[\x20\x09-\x0D]+"
#: A document needs so many words, and at most this share of them in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: A line without an end mark is a menu entry or caption up to so many words.
SHORT_LINE_WORDS = 8
#: Failed lines may hold at most this share of a document's characters.
MOST_LOST = 0.5
#: Phrases of notices that stand on their own line, in lower case.
NOTICES = (r"licensed under|all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)|"
           r"we use cookies|enable javascript|subscribe to our|sign up for our|copyright (©|\(c\)|[0-9]{4})")


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``_repeated``: how many of ``_words`` stand in a three-word window that the text holds twice or more."""
    # Hashes of neighbouring pairs, then of neighbouring pairs of those: one for each window of three words.
    pairs = F.zip_with("_words", F.expr("slice(_words, 2, greatest(size(_words) - 1, 0))"), lambda a, b: F.xxhash64(a, b))
    docs = docs.withColumn("_pairs", pairs)
    windows = F.zip_with("_pairs", F.expr("slice(_pairs, 2, greatest(size(_pairs) - 1, 0))"), lambda a, b: F.xxhash64(a, b))
    docs = docs.withColumn("_windows", F.slice(windows, 1, F.greatest(F.size("_words") - 2, F.lit(0))))
    located = F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(some, located))
    again = F.filter("_sorted", lambda x, i: F.coalesce(F.get("_sorted", i + 1)["window"] == x["window"], F.lit(False))
                     | F.coalesce(F.get("_sorted", i - 1)["window"] == x["window"], F.lit(False)))
    docs = docs.withColumn("_at", F.sort_array(F.transform(again, lambda x: x["at"])))
    # Each window covers three words, or as many as there are up to the next repeated window.
    covered = F.transform("_at", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - x, F.lit(3))))
    total = F.aggregate(covered, F.lit(0), lambda n, x: n + x)
    return (docs.withColumn("_repeated", F.coalesce(total, F.lit(0)).cast("long"))
            .drop("_pairs", "_windows", "_sorted", "_at"))


def _line_passes(line: Column) -> Column:
    bare = F.btrim(line, F.lit(SPACE))
    short = F.size(F.split(bare, SPACE_CLASS)) <= SHORT_LINE_WORDS
    symbols = F.length(F.regexp_replace(bare, r"[^#*$%&|<>]+", ""))
    return ~((short & ~bare.rlike(r"[.!?…。！？:;,\"'”’»)]$"))
             | bare.rlike(r"\|[^|]*\|")
             | (symbols * 10 > F.length(bare))
             | ((F.upper(bare) == bare) & (F.lower(bare) != bare) & (F.length(bare) > 20))
             | (F.lower(bare).rlike(NOTICES) & (F.length(bare) < 200)))


def clean_lines(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` with the struct ``out``: the measures of the whole text, its clean text, and whether it is kept.

    ``clean_text`` holds the lines that pass, in order; ``kept`` is false for documents that fail by
    themselves or lose more than half of their text with failed lines. A null text counts as one
    without words: every measure is 0 and it isn't kept. A column named ``out`` is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != out]).alias("_row"), whole.alias("_text"))
    bare = F.btrim("_text", F.lit(SPACE))
    rows = rows.withColumn("_words", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_CLASS)))
    rows = rows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != ""))
    rows = _repeated_words(rows).withColumn("_passed", F.filter("_lines", _line_passes))
    n = F.size("_words")
    rows = rows.select(
        "_row", n.cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_repeated").alias("n_repeat_words"),
        ((n < LEAST_WORDS) | (F.col("_repeated") > MOST_REPEATED * n)).alias("base_failed"),
        F.array_join("_passed", "\n").alias("clean_text"), F.length(F.array_join("_lines", "\n")).alias("_before"))
    kept = ~F.col("base_failed") & (F.length("clean_text") >= (1 - MOST_LOST) * F.col("_before"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text")
    return rows.select("_row.*", F.struct(*fields, kept.alias("kept")).alias(out))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether line-first cleaning keeps it."""
    docs = clean_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                            "n_repeat_words", "base_failed", "kept")])
