"""Chat conversations as training examples, one per assistant reply.

Each reply becomes an example of its own: all turns before it are the context
and only the reply is trained on.  An example is one text in which every turn
reads ``<|turn|>role<|text|>text<|end|>``; inside roles and texts a backslash is doubled
and ``<|`` becomes ``<\\|``, so control strings in a text cannot be mistaken
for the template's and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end) from (conv_id, turn, role, text).

    ``loss_start`` and ``loss_end`` bound the characters of ``text`` that are
    trained on, the reply without its marks.  Turns after the last reply form a
    last example with the whole conversation and nothing to train on
    (``loss_start`` = ``loss_end``), so no turn is lost.  Null roles and texts
    are empty; turns of equal number, repeated rows included, follow each other
    in the order of role and text, those without a number first.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2 ** 63))).alias("turn"), role.alias("role"),
        text.alias("text")))).alias("turns"))
    shown = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"), F.length(escape(t["text"])).alias("size"),
        F.concat(F.lit("<|turn|>"), escape(t["role"]), F.lit("<|text|>"), escape(t["text"]), F.lit("<|end|>")).alias("shown")
    )).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == F.size("turns")) | F.get("turns", i - 1)["reply"])
    joined = F.array_join(F.slice("turns.shown", 1, F.col("end")), "")
    last = F.get("turns", F.col("end") - 1)
    stop = F.length("text") - len("<|end|>")
    return (shown.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
            .select("conv_id", "example", joined.alias("text"), last.alias("last"))
            .select("conv_id", "example", "text",
                    (stop - F.when(F.col("last.reply"), F.col("last.size")).otherwise(0)).alias("loss_start"),
                    stop.alias("loss_end")))


def trained_text(text: str = "text") -> Column:
    """The restored text between an example's loss bounds."""
    return unescape(F.substring(F.col(text), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))


def read_turns(text: str = "text") -> Column:
    """The (role, text) turns of an example, restored from its text."""
    parts = F.slice(F.split(F.col(text), r"<\|end\|>"), 1, F.size(F.split(F.col(text), r"<\|end\|>")) - 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.regexp_extract(p, r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)<\|text\|>(.*)", 1)).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its examples hold: the turns
    of the longest one, and all trained text in order."""
    # Examples stay where their conversation was gathered, so this moves no text.
    each = examples.select("conv_id", "example", "text", F.length("text").alias("size"),
                           trained_text().alias("trained"))
    whole = F.max_by("text", "example").alias("whole")
    trained = F.array_sort(F.collect_list(F.struct("example", "trained")))["trained"]
    script = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (each.groupBy("conv_id").agg(whole, F.array_join(trained, "").alias("trained"),
                                        F.sum("size").alias("formatted_chars"))
            .withColumn("turns", read_turns("whole"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(script, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"))
