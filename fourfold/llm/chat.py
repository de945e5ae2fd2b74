"""Training examples from conversations: one for each assistant turn, with all turns before it as context.

Only the reply is trainable. Each turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``. Where a text holds something that reads like a control string of this or another common
template, a backslash after its first character makes it plain text; texts that hold such a backslash
already get one more, so reading back gives every text exactly. Turns after the last reply have no
reply to train on; they make one more example without a trainable part, so that no turn is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: What follows the first character of a control string: ``<|...``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>``.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """A text in which nothing reads like a control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def format_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Training examples of all conversations in ``turns`` (``key``, ``turn``, ``role``, ``text``).

    Returns ``key``, ``example`` (from 0), ``is_last``, ``formatted``, and the trainable part as
    ``loss_start`` and ``loss_end`` in code points, equal where there is none. Turns are ordered by
    ``turn``, null first; equal turns by role, then text, and repeated rows stay repeated. Null roles and
    texts count as empty. Further columns are ignored. A conversation is one row while it is formatted.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(f"`{key}`").alias("_key")).agg(F.sort_array(F.collect_list(row)).alias("_turns"))
    heads = F.transform("_turns", lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit("\n")))
    whole = whole.select("_key", "_turns", heads.alias("_heads"),
                         F.transform("_turns", lambda t: escape(t["text"])).alias("_texts"))
    whole = whole.select("_key", "_heads", "_texts", F.zip_with(
        "_heads", "_texts", lambda h, t: F.concat(h, t, F.lit(CLOSE + "\n"))).alias("_parts"),
        F.filter(F.transform("_turns", lambda t, i: F.when((t["role"] == "assistant"), i + 1)),
                 lambda i: i.isNotNull()).alias("_replies"))
    n = F.size("_parts")
    # A last example for the turns after the last reply has the number past the last turn.
    tail = F.when(F.coalesce(F.try_element_at("_replies", F.lit(-1)), F.lit(0)) < n, F.array(n + 1)).otherwise(F.array().cast("array<int>"))
    whole = whole.withColumn("_ends", F.concat("_replies", tail))
    each = whole.select("*", F.posexplode("_ends").alias("example", "_end"))
    context = F.array_join(F.expr("slice(_parts, 1, _end - 1)"), "")
    each = each.select(F.col("_key").alias(key), "example", (F.col("example") == F.size("_ends") - 1).alias("is_last"),
                       context.alias("_context"), F.get("_heads", F.col("_end") - 1).alias("_head"),
                       F.get("_texts", F.col("_end") - 1).alias("_reply"))
    start = F.length("_context") + F.coalesce(F.length("_head"), F.lit(0))
    return each.select(
        key, "example", "is_last",
        F.concat("_context", F.coalesce(F.concat("_head", "_reply", F.lit(CLOSE + "\n")), F.lit(""))).alias("formatted"),
        start.alias("loss_start"), (start + F.coalesce(F.length("_reply"), F.lit(0))).alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|im_start\|>")
    parts = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(_between(p)).alias("text")))


def _between(part: Column) -> Column:
    """What stands between the line break after a turn's role and the end of the turn."""
    start = F.length(F.substring_index(part, "\n", 1)) + 2
    return F.substring(part, start, F.length(part) - start - len(CLOSE))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation's turns and trainable text, read back from its formatted examples."""
    examples = format_conversations(turns)
    loss = unescape(F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.select("conv_id", "example", F.length("formatted").alias("_chars"), loss.alias("_loss"),
                           F.when(F.col("is_last"), read_turns(F.col("formatted"))).alias("_turns"))
    told = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read.select("conv_id", "example", "_chars", "_loss", F.size("_turns").alias("_n"), told.alias("_told"))
    by = read.groupBy("conv_id").agg(
        F.max("_n").cast("long").alias("n_turns"), F.max("_told").alias("_told"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "_loss"))), lambda x: x["_loss"]), "").alias("_loss"),
        F.sum("_chars").cast("long").alias("formatted_chars"))
    return by.select("conv_id", "n_turns", F.sha2("_told", 256).alias("turns_sha256"),
                     F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                     "formatted_chars")
