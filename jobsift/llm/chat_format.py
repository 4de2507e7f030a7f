"""Formats the best branches of reply trees as training conversations.

Ancestors are found by self-joins that double their reach each time, on ids and
scores only, so a thread of n messages takes about log2(n) joins. Leaves are
ranked by the summed score of their path, and the messages of the chosen paths
are collected and written with a template that can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.config import shared_dir

#: What follows the first character of a string that tokenizers may take for a control token.
_CONTROL = r"(?=\||/?s>|/?INST\])"
_TURN = r"(?s)<\|([^|]*)\|>\n(.*?)<\|end\|>\n"


def escape(text: Column) -> Column:
    """Puts a backslash into control strings, so that none is left; :func:`unescape` takes it out again."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(conv_id, leaf_id, message_id, depth) of the messages on the ``branches`` best paths of each conversation.

    ``messages``: conv_id, message_id, parent_id, score. A message whose parent
    is missing starts a tree; messages that reply to each other in a ring have
    no root and are left out. Paths rank by summed score (null: 0), then by leaf_id.
    """
    shared_dir(messages.sparkSession)
    nodes = messages.select("conv_id", "message_id", "parent_id", F.coalesce(F.col("score"), F.lit(0)).cast("double").alias("score"))
    known = nodes.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known")).distinct()
    # One row a message: its ancestor at a distance of 2^k (null: above the root), and what lies before it.
    jump = (nodes.join(known, ["conv_id", "parent_id"], "left")
            .select("conv_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), "score", F.lit(1).alias("steps")).checkpoint())
    longest = jump.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    replies = jump.where("up is not null").select("conv_id", F.col("up").alias("message_id")).distinct()
    levels = [jump]
    for _ in range(int(longest).bit_length()):
        above = jump.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("up2"), F.col("score").alias("score2"), F.col("steps").alias("steps2"))
        jump = jump.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "message_id", F.col("up2").alias("up"), (F.col("score") + F.coalesce("score2", F.lit(0.0))).alias("score"),
            (F.col("steps") + F.coalesce("steps2", F.lit(0))).alias("steps")).checkpoint()
        levels.append(jump)
    leaves = jump.where("up is null").join(replies, ["conv_id", "message_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "message_id"))
    path = leaves.withColumn("rank", rank).where(F.col("rank") <= branches).select(
        "conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.col("steps").alias("depth"))
    for k in range(len(levels) - 2, -1, -1):  # every distance is a sum of different powers of two
        step = levels[k].where("up is not null").select("conv_id", "message_id", "up")
        path = path.unionByName(path.join(step, ["conv_id", "message_id"]).select(
            "conv_id", "leaf_id", F.col("up").alias("message_id"), (F.col("depth") - (1 << k)).alias("depth"))).checkpoint()
    return path


def format_replies(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(conv_id, leaf_id, formatted, loss_spans): each chosen path as one text.

    ``messages``: conv_id, message_id (unique in its conversation), parent_id,
    score, role, text; nulls in role and text count as empty. Each turn is
    written as ``<|role|>``, a line end, the text, ``<|end|>``, a line end;
    control strings inside texts are escaped. ``loss_spans`` has start (from 0)
    and length, in code points, of each assistant text within ``formatted``.
    """
    turn = F.struct("depth", F.url_encode(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = (best_paths(messages, branches).join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
             .groupBy("conv_id", "leaf_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    written = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n")))
    no_spans = F.array().cast("array<struct<start:int,length:int>>")

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.char_length(t["role"]) + 5
        size = F.char_length(t["text"])
        span = F.struct(start.alias("start"), size.alias("length"))
        return F.struct((start + size + 8).alias("at"), F.when(t["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate("turns", F.struct(F.lit(0).alias("at"), no_spans.alias("spans")), add, lambda s: s["spans"])
    return turns.select("conv_id", "leaf_id", F.array_join(written, "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(F.url_decode(r).alias("role"), unescape(t).alias("text")))


def as_replies(conversations: DataFrame) -> DataFrame:
    """Flat conversations as trees with one branch: each row replies to the one before it by turn, then role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.withColumn("message_id", F.row_number().over(order))
    return numbered.select("conv_id", "message_id", (F.col("message_id") - 1).alias("parent_id"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats (conv_id, turn, role, text) rows and reads the result back: turns, text under the loss mask, and size."""
    formatted = format_replies(as_replies(conversations)).withColumn("turns", read_turns(F.col("formatted")))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                            F.char_length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                            F.char_length("formatted").cast("bigint").alias("formatted_chars"))
