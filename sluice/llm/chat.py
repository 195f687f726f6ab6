"""Chats written out as training examples, one for each reply.

An example holds the chat up to a reply; only that reply is to be learned.
Every turn stands between control strings that no text can contain: where a
text or a role has one, a backslash is put behind its first character, and one
more where it already has some, so that reading takes exactly those out again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BEGIN, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What no text may bring into an example: this template's strings and others that tokenizers know.
CONTROLS = (BEGIN, ROLE_END, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_REST = "(?=" + "|".join(re.escape(x[1:]) for x in CONTROLS) + ")"


def escaped(text: Column) -> Column:
    """``text`` without any control string; :func:`unescaped` gives it back."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def _by_chat(rows: DataFrame, entry: Column) -> DataFrame:
    """``(conv_id, entries)`` of each chat, in order; a row without an id is a chat of its own."""
    chats = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return chats.union(rows.where("conv_id is null").select("conv_id", F.array(entry).alias("entries")))


def reply_examples(turns: DataFrame) -> DataFrame:
    """An example for every assistant turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``place`` (the turn's place in its chat, from 0),
    ``text`` (all turns up to that one), ``loss_start`` and ``loss_end`` (the
    code points of ``text`` to learn from: the reply without its markers) and
    ``last``.  A chat that does not end with a reply has one more example, in
    which nothing is learned, so that the one marked ``last`` always holds the
    whole chat.

    A NULL text or role counts as empty.  Turns go by number, those without
    one last, equal ones by role and text; repeated rows are repeated turns.  A
    row without a ``conv_id`` is a chat of its own.  Without rows there are no
    examples.  A chat is held as one value, and its examples grow with the
    square of its length, as each repeats what came before.
    """
    entry = F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    chats = _by_chat(turns.select("conv_id", "turn", "role", "text"), entry)
    chats = chats.select(
        "conv_id",
        F.transform("entries", lambda x: x.role == "assistant").alias("reply"),
        F.transform("entries", lambda x: escaped(x.text)).alias("said"),
        F.transform("entries", lambda x: F.concat(F.lit(BEGIN), escaped(x.role), F.lit(ROLE_END))).alias("opening"),
    )
    turn = F.zip_with("opening", "said", lambda x, y: F.concat(x, y, F.lit(END)))
    chats = chats.select("conv_id", "reply", F.transform("said", F.length).alias("size"), turn.alias("written"))
    end = F.size("reply") - 1
    places = F.filter(F.sequence(F.lit(0), end), lambda i: F.get("reply", i) | (i == end))
    examples = chats.select("*", F.explode(places).alias("place"))
    text = F.array_join(F.slice("written", 1, F.col("place") + 1), "")
    examples = examples.select("conv_id", "place", text.alias("text"), F.get("reply", "place").alias("reply"), F.get("size", "place").alias("size"), (F.col("place") == end).alias("last"))
    loss_end = F.length("text") - len(END)
    return examples.select("conv_id", "place", "text", (loss_end - F.when(F.col("reply"), F.col("size")).otherwise(0)).alias("loss_start"), loss_end.alias("loss_end"), "last")


def write_examples(examples: DataFrame, folder: str) -> None:
    """Write examples as Parquet; what those of one chat repeat is compressed away."""
    examples.write.option("compression", "zstd").option("parquet.page.size", 8 << 20).parquet(folder)


def read_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The chats that written examples hold: ``conv_id``, ``turns``, ``learned`` and ``formatted_chars``.

    ``turns`` are the ``(role, text)`` of the whole chat, ``learned`` the texts
    under the loss masks in order, both as they were before escaping, and
    ``formatted_chars`` counts the code points of all its examples.
    """
    loss = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    entry = F.struct(
        "place",
        F.when(F.col("loss_end") > F.col("loss_start"), unescaped(loss)).alias("learned"),
        F.when(F.col("last"), F.col("text")).alias("chat"),
        F.length("text").cast("long").alias("size"),
    )
    written = F.split(F.element_at("entries.chat", -1), re.escape(END))
    written = F.slice(written, 1, F.size(written) - 1)  # nothing follows the last end
    turns = F.transform(written, lambda x: F.split(F.substring(x, len(BEGIN) + 1, 2**31 - 1), re.escape(ROLE_END)))
    return _by_chat(spark.read.parquet(folder), entry).select(
        "conv_id",
        F.transform(turns, lambda x: F.struct(unescaped(x[0]).alias("role"), unescaped(x[1]).alias("text"))).alias("turns"),
        F.filter("entries.learned", lambda x: x.isNotNull()).alias("learned"),
        F.reduce("entries.size", F.lit(0).cast("long"), lambda x, y: x + y).alias("formatted_chars"),
    )
