"""Chats from messages that quote each other, as in mail and forums.

Lines are read by how often they are quoted. Quoted paragraphs are normalised
and hashed, and joined to the message that wrote them; the message quoted at the
lowest level is the one replied to. Following the replies gives every message
its thread and its depth, and what remains of its text are its own words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.storage import materialize

#: Quote marks at the start of a line, with blanks between and one after them.
QUOTE_MARKS = r"^(?:[ \t]*>)+[ \t]?"
#: Ends of a line that introduces a quotation: "... wrote:" in four languages.
ATTRIBUTION = r"(?i)(wrote|schrieb|écrit|escribió)\s*:\s*$"
#: Stands for a null turn, before all others.
_NO_TURN = -(1 << 62)


def _lines(messages: DataFrame) -> DataFrame:
    """Lines of all messages with quote level, body and paragraph number."""
    marks = F.regexp_extract("raw", QUOTE_MARKS, 0)
    lines = messages.select("chat", "message", F.posexplode(F.split("text", "\r?\n")).alias("line", "raw"))
    lines = lines.withColumns({"level": F.length(F.regexp_replace(marks, "[^>]", "")), "body": F.regexp_replace("raw", QUOTE_MARKS, "")})
    order = Window.partitionBy("chat", "message").orderBy("line")
    introduces = (F.col("level") == 0) & (F.lead("level").over(order) > 0) & F.col("body").rlike(ATTRIBUTION)
    blank = F.trim("body") == ""
    lines = lines.withColumns({"introduces": introduces, "blank": blank})
    begins = F.coalesce((F.lag("level").over(order) != F.col("level")) | F.lag("blank").over(order), F.lit(True))
    lines = lines.withColumn("begins", begins.cast("int"))
    return lines.filter(~F.coalesce("introduces", F.lit(False))).withColumn("paragraph", F.sum("begins").over(order))


def _joined(separator: str) -> F.Column:
    ordered = F.sort_array(F.collect_list(F.struct("line", "body")))
    return F.array_join(F.transform(ordered, lambda x: x["body"]), separator)


def _depths(replies: DataFrame) -> DataFrame:
    """``thread`` (the first message) and ``depth`` of every message, by
    doubling the steps up the replies until all have arrived. A message that
    went up fewer steps than it could has arrived and stays as it is."""
    up = replies.select("chat", "message", F.coalesce("reply_to", "message").alias("thread"), F.col("reply_to").isNotNull().cast("long").alias("depth"))
    up, steps = materialize(up), 1
    while not (moving := up.filter(F.col("depth") == steps)).isEmpty():
        above = up.select("chat", F.col("message").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        moved = moving.join(above, ["chat", "thread"]).select("chat", "message", F.col("next").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"))
        up, steps = materialize(up.filter(F.col("depth") < steps).unionByName(moved)), 2 * steps
    return up


def thread_messages(
    messages: DataFrame, chat_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Messages without quotations, in reply order by ``thread`` and ``depth``.

    Per message: ``conv_id``, ``turn``, ``role``, ``text`` (its own words,
    without quoted lines and the lines that introduce them), ``reply_to`` and
    ``thread`` (turns of the message replied to and of the first one; a message
    that replies to none begins a thread) and ``depth``.

    Paragraphs are compared in lower case with single blanks. One that several
    messages of a chat wrote belongs to the latest of them before the quotation;
    of several messages quoted, the latest at the lowest quote level with a known
    writer is replied to. Null texts count as empty and a null turn comes before
    all others; messages without a ``conv_id`` form one chat. Repeated rows count
    once; other columns are ignored; an empty table gives no rows.
    """
    place = F.struct(F.coalesce(F.col(order_col).cast("long"), F.lit(_NO_TURN)).alias("turn"), F.xxhash64(role_col, text_col).alias("hash"))
    text = F.coalesce(text_col, F.lit(""))
    # within a struct, a null equals a null in joins
    chat = F.struct(F.col(chat_col).alias("id"))
    sent = messages.select(chat.alias("chat"), place.alias("message"), F.col(role_col).alias("role"), text.alias("text"))
    sent = sent.dropDuplicates(["chat", "message"])
    lines = materialize(_lines(sent))

    paragraphs = lines.filter("not blank").groupBy("chat", "message", "level", "paragraph").agg(_joined(" ").alias("passage"))
    plain = F.lower(F.trim(F.regexp_replace("passage", r"\s+", " ")))
    paragraphs = materialize(paragraphs.select("chat", "message", F.col("message.turn").alias("turn"), "level", F.sha2(plain, 256).alias("digest")))
    # one row per passage, chat and turn, however many messages repeat it
    wrote = F.when(F.col("level") == 0, F.col("message"))
    turns = paragraphs.groupBy("chat", "digest", "turn").agg(F.min(wrote).alias("beside"), F.max(wrote).alias("last"))
    before = Window.partitionBy("chat", "digest").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    writers = turns.withColumn("earlier", F.max("last").over(before)).select("chat", "digest", "turn", "earlier", "beside")
    quoted = paragraphs.filter("level > 0").join(writers, ["chat", "digest", "turn"])
    quoted = quoted.withColumn("writer", F.coalesce("earlier", F.when(F.col("beside") < F.col("message"), F.col("beside")))).filter("writer is not null")
    nearest = F.max(F.struct(-F.col("level"), "writer"))["writer"]
    replies = quoted.groupBy("chat", "message").agg(nearest.alias("reply_to"))
    linked = sent.select("chat", "message", "role").join(replies, ["chat", "message"], "left")
    depths = _depths(linked)

    own = lines.filter("level = 0").groupBy("chat", "message").agg(_joined("\n").alias("text"))
    rows = linked.join(depths, ["chat", "message"]).join(own, ["chat", "message"], "left")
    turn = lambda c: F.when(F.col(c)["turn"] != _NO_TURN, F.col(c)["turn"])
    return rows.select(
        F.col("chat")["id"].alias("conv_id"),
        turn("message").alias("turn"),
        "role",
        F.btrim(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"),
        turn("reply_to").alias("reply_to"),
        turn("thread").alias("thread"),
        "depth",
    )
