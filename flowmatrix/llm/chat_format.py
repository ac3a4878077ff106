"""Conversations as training text, with Spark expressions only.

Turns of a conversation are sorted, neighbouring turns of one role share a
header, and control strings inside texts are escaped so that the conversation
can be read back exactly. The text comes in segments that say whether the
training loss covers them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that chat templates give a meaning: those used here, and common ones that a text must not smuggle in.
_CONTROL = r"(\|turn\|>|\|text\|>|\|end\|>|\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """Put a backslash behind the first character of each control string, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` needs conv_id, turn, role and text. Returns conv_id, segments
    (array of text and loss, in order; loss marks the assistant's words) and
    formatted (the segments in one string). Turns come by turn number (null
    last), then role, then text, so repeated rows and ties give the same
    result each time; repeated rows stay. Null roles and texts count as empty.
    Rows with a null conv_id form one conversation. A conversation is one value,
    so it has to fit into a row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    talks = turns.select("conv_id", F.struct(F.isnull("turn").alias("unnumbered"), "turn", role.alias("role"), text.alias("text")).alias("t"))
    talks = talks.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        previous = F.get(F.col("turns"), i - 1)["role"]
        header = F.when((i > 0) & (previous == turn["role"]), F.lit(TEXT)).otherwise(
            F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(TURN), escaped(turn["role"]), F.lit(TEXT)))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(header, F.lit(False)), part(escaped(turn["text"]), turn["role"] == "assistant"))

    closed = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    talks = talks.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), closed).alias("segments"))
    return talks.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_conversations(formatted: Column) -> Column:
    """The turns (role and text) that a formatted conversation holds."""
    runs = F.split(F.regexp_replace(formatted, r"^<\|turn\|>|<\|end\|>$", ""), r"<\|end\|><\|turn\|>")

    def turns(run: Column) -> Column:
        parts = F.split(run, r"<\|text\|>")
        return F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda text: F.struct(
            unescaped(parts[0]).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(runs, turns))
