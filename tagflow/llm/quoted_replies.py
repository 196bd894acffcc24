"""Conversations from messages that quote what they answer.

A line's quote level is its number of leading ``>`` marks. Lines of one level in
a row form a passage, whose paragraphs and lines are normalised and hashed. Each
quoted one is joined to the last message before that wrote it, so each message finds what it replies
to, and linked messages form a conversation in which quotes are no longer needed.

Everything here is DataFrame functions. A quoted paragraph or line has one last writer, so
it gives one row however often it was quoted or said.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.llm.ordering import last_before
from tagflow.session import stored

_MARKS = r"^(?:[ \t]*>)+"
#: A line that only says who wrote the quote below it.
_INTRODUCES = r"(?i)\b(wrote|writes|schrieb|a écrit|escribió)\s*:\s*$"


def passages(messages: DataFrame) -> DataFrame:
    """(scope, message_id, sent, level, run, text): each message's passages in order.

    Level 0 is the message's own text. A blank line ends a passage only for
    hashing, not here. A message without any text has no passage.
    """
    lines = messages.select(
        "scope", "message_id", "sent", F.posexplode(F.split(F.coalesce("text", F.lit("")), r"\r?\n")).alias("i", "line")
    )
    level = F.length(F.regexp_replace(F.regexp_extract("line", _MARKS, 0), r"[^>]", ""))
    lines = lines.withColumns({"level": level, "line": F.regexp_replace("line", _MARKS + " ?", "")})
    order = Window.partitionBy("scope", "message_id").orderBy("i")
    introduces = (F.col("level") == 0) & (F.lead("level").over(order) > 0) & F.col("line").rlike(_INTRODUCES)
    lines = lines.withColumn("introduces", introduces).where(~F.coalesce("introduces", F.lit(False)))
    changed = F.coalesce((F.col("level") != F.lag("level").over(order)).cast("int"), F.lit(0))
    lines = lines.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("i", "line"))), lambda x: x["line"]), "\n")
    whole = lines.groupBy("scope", "message_id", "sent", "run", "level").agg(F.regexp_replace(joined, r"^\s+|\s+$", "").alias("text"))
    return whole.where(F.regexp_replace("text", r"\s+", "") != "")


def threads(replies: DataFrame) -> DataFrame:
    """(message_id, conversation_id) for every message that replies or is replied to.

    A message answers one earlier message, so replies form trees. In each round
    every message looks twice as far up as before, until all see the top of
    their tree: the rounds grow with the logarithm of the longest thread.
    ``conversation_id`` is the smallest message_id of the tree.
    """
    seen = replies.select("message_id", F.col("reply_to").alias("top"), F.lit(False).alias("done"))
    while not (climbing := seen.where("not done")).isEmpty():
        further = seen.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("done").alias("last"))
        moved = climbing.join(further, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), F.coalesce("last", F.lit(True)).alias("done")
        )
        seen = stored(seen.where("done").unionByName(moved), "threads")
    names = stored(seen.groupBy("top").agg(F.min("message_id").alias("first")).select("top", F.least("top", "first").alias("conversation_id")), "tops")
    return seen.join(names, "top").select("message_id", "conversation_id").unionByName(
        names.select(F.col("top").alias("message_id"), "conversation_id")
    )


def _answered(parts: DataFrame) -> DataFrame:
    """(message_id, reply_to) of every message with a quote whose writer is found, from its passages."""
    plain = lambda text: F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))
    units = lambda pattern, whole: F.transform(
        F.split("text", pattern), lambda x: F.struct(F.lit(whole).alias("whole"), plain(x).alias("words"))
    )
    said = parts.where("scope is not null and sent is not null").select(
        "scope", "message_id", "sent", "level", F.explode(F.concat(units(r"\n\s*\n", True), units(r"\n", False))).alias("unit")
    ).where("unit.words != ''")
    code = F.sha2(F.concat_ws("\n", F.col("scope").cast("string"), F.col("unit.whole").cast("string"), "unit.words"), 256)
    # At one time, quotes come first, so that they meet only what was written earlier.
    said = said.select(
        code.alias("code"), "sent", (F.col("level") == 0).alias("own"), "message_id", "level",
        F.col("unit.whole").alias("whole"), F.length("unit.words").alias("chars"),
        F.when(F.col("level") == 0, F.struct("sent", "message_id")).alias("writer"),
    ).distinct()
    met = last_before(said, "code", ["sent", "own", "message_id", "level"], "writer").where("level > 0 and last is not null")
    votes = met.groupBy("message_id", "level", "whole", "last").agg(F.sum("chars").alias("chars"))
    best = F.max(F.struct((-F.col("level")).alias("near"), "whole", "chars", "last"))
    return votes.groupBy("message_id").agg(best.alias("best")).select("message_id", F.col("best.last.message_id").alias("reply_to"))


def conversations(messages: DataFrame) -> DataFrame:
    """(message_id, conversation_id, reply_to, sent, text) for every message.

    ``messages`` has message_id, sent (any ordered type), text and scope: the list,
    channel or subject within which replies quote each other. ``reply_to`` is
    the message whose words are quoted at the lowest level that is found. Whole paragraphs
    decide before single lines, and the last message before the quote that wrote them is meant; where those are several,
    the one with most characters quoted, then the latest. Without a scope or a time, a message
    answers nobody. ``conversation_id`` is the smallest message_id linked
    over replies, and ordering a conversation by ``sent`` puts every message after
    the one it answers. ``text`` has no quotes. A null or empty text gives an
    empty one; rows that repeat a message_id count once.
    """
    messages = messages.select("scope", "message_id", "sent", "text").dropDuplicates(["message_id"])
    parts = stored(passages(messages), "passages")
    replies = stored(_answered(parts), "replies")
    runs = F.sort_array(F.collect_list(F.struct("run", "text")))
    own = parts.where("level = 0").groupBy("message_id").agg(
        F.array_join(F.transform(runs, lambda x: x["text"]), "\n").alias("text")
    )
    return (
        messages.select("message_id", "sent")
        .join(replies, "message_id", "left")
        .join(threads(replies), "message_id", "left")
        .join(own, "message_id", "left")
        .select(
            "message_id", F.coalesce("conversation_id", "message_id").alias("conversation_id"), "reply_to", "sent",
            F.coalesce("text", F.lit("")).alias("text"),
        )
    )
