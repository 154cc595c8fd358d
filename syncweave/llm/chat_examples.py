"""Turn conversations into training examples, one per assistant reply.

An example holds all turns up to one assistant reply, and only that reply is
trainable.  A turn is written as ``<turn>role<turn|>text</turn>``.  Where a role
or text itself holds such a control string, a backslash is set after its ``<``;
one that already has backslashes there gets one more.  Taking one away restores
the text, and ordinary text is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<turn>", "<turn|>", "</turn>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def training_examples(turns: DataFrame) -> DataFrame:
    """Return (conv_id, example, text, reply_start, reply_chars) from rows of (conv_id, turn, role, text).

    ``example`` is the number of turns in it.  The trainable reply is the
    ``reply_chars`` characters after the first ``reply_start`` of ``text``.  Turns
    after the last assistant reply form a last example with nothing to train, so
    that every turn is written.  Turns are ordered by ``turn``, then role and
    text; repeated rows are kept; null roles and texts are empty; rows without a
    conversation id form one conversation.  Other columns are ignored.
    """
    empty = F.lit("")
    ordered = turns.groupBy(turns["conv_id"].alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(
        turns["turn"].alias("turn"), F.coalesce(turns["role"], empty).alias("role"),
        F.coalesce(turns["text"], empty).alias("text")))).alias("turns"))
    written = ordered.withColumn("parts", F.transform("turns", lambda t: F.concat(
        F.lit(OPEN), escape(t["role"]), F.lit(MIDDLE), escape(t["text"]), F.lit(CLOSE))))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        (F.get("turns", i - 1)["role"] == "assistant") | (i == F.size("turns"))))
    examples = written.select("conv_id", "turns", "parts", F.explode(ends).alias("example"))
    last = F.get("turns", F.col("example") - 1)
    reply = F.when(last["role"] == "assistant", F.length(escape(last["text"]))).otherwise(0)
    return (examples.withColumn("reply_chars", reply)
            .select("conv_id", "example", F.array_join(F.slice("parts", 1, F.col("example")), "").alias("text"), "reply_chars")
            .withColumn("reply_start", F.length("text") - len(CLOSE) - F.col("reply_chars")))


def read_back(examples: DataFrame) -> DataFrame:
    """Recover each conversation's turns and trainable replies from its formatted examples.

    Returns (conv_id, turns, replies, formatted_chars): the turns in order as
    (role, text), the trainable texts in order, and the characters of all examples.
    """
    reply = unescape(F.expr("substring(text, reply_start + 1, reply_chars)"))
    told = F.when(F.get(F.split(F.expr("substring(text, 1, reply_start)"), CLOSE, -1), F.col("example") - 1)
                  == F.lit(f"{OPEN}assistant{MIDDLE}"), F.struct("example", reply.alias("text")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sort_array(F.collect_list(told)).alias("replies"),
        F.sum(F.length("text").cast("bigint")).alias("formatted_chars"))
    parts = F.slice(F.split("text", CLOSE, -1), 1, F.size(F.split("text", CLOSE, -1)) - 1)
    return whole.select(
        "conv_id",
        F.transform(parts, lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), MIDDLE, 1)).alias("role"),
            unescape(F.substring_index(p, MIDDLE, -1)).alias("text"))).alias("turns"),
        F.transform("replies", lambda r: r["text"]).alias("replies"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return sizes and digests per conversation."""
    back = read_back(training_examples(turns))
    trained = F.array_join("replies", "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
