"""Rebuild conversations from messages that quote each other, and remove the quotes.

Lines that begin with ``>`` are quotes; the number of marks is their level. Quoted and
original lines are normalised and hashed, and each quoted line is linked to the earliest
message of its thread that wrote it. A message answers the one that most of its outermost
resolvable quotes come from. Following the answers up gives each message its conversation
and its place in it: the number of answers since the first message.

Only DataFrame functions are used. Defined results: null texts are empty; messages that
quote nothing known start a conversation; a message never answers a later one; rows that are
equal in thread, id, role and text are one message, while different messages may share an id;
a message without a thread or id is a conversation of its own; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.tables import stored
from cuadre.llm.text import whole

MARKS = r"^([\x20\t]*>)+"


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[^>]", ""))


def _key(line: Column) -> Column:
    """Hash of a line without marks, case and spacing."""
    plain = F.btrim(F.lower(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " ")))
    return F.when(plain != "", F.struct(F.xxhash64(plain).alias("a"), F.xxhash64(F.lit(1), plain).alias("b")))


def answers(messages: DataFrame) -> DataFrame:
    """For each message (thread, id) that answers another one: that one's id as ``parent``.

    Reads thread, id and text. An id is a pair (id, copy); only its first part tells which message is earlier.
    """
    lines = messages.select("thread", "id", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("thread", "id", quote_level(F.col("line")).alias("level"), _key(F.col("line")).alias("key")).where("key is not null")
    written = lines.where("level = 0").groupBy("thread", "key").agg(F.min("id").alias("parent"))
    best = F.struct(-F.col("level"), F.col("n"), F.col("parent"))
    return (
        lines.where("level > 0").join(written, ["thread", "key"]).where("parent.id < id.id")
        .groupBy("thread", "id", "level", "parent").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("thread", "id").agg(F.max_by("parent", best).alias("parent"))
    )


def conversations(messages: DataFrame, id_col: str, thread_col: str, role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per message: its thread, id, first message and place in the conversation, role, text without quotes, and the conversation's number."""
    copy = F.xxhash64(F.col(role_col), F.lit(0), whole(F.col(text_col)))  # tells messages with the same id apart
    m = stored(messages.select(
        F.col(thread_col).alias("thread"), F.struct(F.col(id_col).alias("id"), copy.alias("copy")).alias("id"), F.col(role_col).alias("role"), whole(F.col(text_col)).alias("text"),
    ).dropDuplicates(), "thread-messages")
    placed = m.where("thread is not null and id.id is not null")
    up = placed.select("thread", "id").join(answers(placed), ["thread", "id"], "left")
    up = stored(up.select("thread", "id", F.coalesce("parent", "id").alias("top"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("place")), "thread-answers")
    while True:  # each round doubles how far up a message sees
        above = up.select("thread", F.col("id").alias("top"), F.col("top").alias("next"), F.col("place").alias("more"))
        up = stored(up.join(above, ["thread", "top"]).select("thread", "id", F.col("next").alias("top"), (F.col("place") + F.col("more")).alias("place"), (F.col("more") > 0).alias("moved")), "thread-answers")
        if up.where("moved").isEmpty():
            break
        up = up.drop("moved")
    own = F.filter(F.split("text", "\n"), lambda line: quote_level(line) == 0)
    top = F.coalesce("top", "id")
    return m.join(up, ["thread", "id"], "left").select(
        F.col("thread").alias(thread_col), F.col("id.id").alias(id_col), top["id"].alias("first_message"), F.coalesce("place", F.lit(0)).alias("place"),
        F.col("role").alias(role_col), F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n")).alias(text_col),
        F.xxhash64("thread", F.lit(0), top["id"], F.lit(0), top["copy"]).alias("conversation"))
