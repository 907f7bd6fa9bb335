"""Formatting conversations of typed content parts as training text.

A turn's content is a list of parts: text, or an attachment (image, audio, document) with
a reference and the number of tokens it will take. All parts of a conversation are laid
out in order; a text stays, an attachment becomes a numbered placeholder and an entry in
``attachments``. The result reads

    <|turn|>user<|text|>Look: <|image_1|><|end|><|turn|>assistant<|text|>A cat.<|end|>

Control strings (``CONTROL``) within roles and texts get an escape character behind their
first one, so none is left; ``unescaped`` undoes this exactly. ``loss_spans`` locates the
text parts of assistant turns, the only characters to learn from.

Turns are ordered by ``turn`` (nulls first), then by role and content. Repeated rows are
turns of their own. Null roles, texts and contents are empty; a conversation's null id is
an id like others. An empty table gives no rows. Everything runs as native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ESCAPE = "␛"
#: Control strings of this template and of other common ones: an opening, then the rest.
CONTROL = r"([<\[])(%s*)(\||/?s>|/?INST\])"
PART = "array<struct<type: string, text: string, ref: string, tokens: bigint>>"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, CONTROL % ESCAPE, f"$1$2{ESCAPE}$3")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, CONTROL.replace("(%s*)", "%s(%s*)") % (ESCAPE, ESCAPE), "$1$2$3")


def text_part(text: str) -> Column:
    """A content of one text part from a plain text column."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), none.alias("ref"), none.alias("tokens"))).cast(PART)


def format_chats(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``content`` of type ``PART``).

    Per conversation: ``conv_id``, ``formatted``, ``loss_spans`` (``start`` from 0 and
    ``length`` in characters), ``attachments`` (``placeholder``, ``type``, ``ref``, ``tokens``)
    and ``attachment_tokens``, their sum.
    """
    role = F.coalesce("role", F.lit("")).alias("role")
    content = F.when(F.size("content") > 0, F.col("content")).otherwise(F.array(F.lit(None).cast(PART[6:-1])))
    by = Window.partitionBy("conv_id")
    rows = turns.select("conv_id", "turn", role, content.alias("content"))
    numbered = rows.withColumn("row", F.row_number().over(by.orderBy("turn", "role", F.to_json("content"))))
    parts = numbered.select("conv_id", "role", "row", F.size("content").alias("parts"), F.posexplode("content").alias("at", "part"))
    attached = F.coalesce(F.col("part.type") != "text", F.lit(False))
    so_far = by.orderBy("row", "at").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("number", F.sum(attached.cast("int")).over(so_far))
    placeholder = F.concat(F.lit("<|"), F.regexp_replace("part.type", r"[^\w]", "_"), F.lit("_"), F.col("number"), F.lit("|>"))
    parts = parts.select(
        "conv_id", "row", "at", "role", "part", attached.alias("attached"),
        F.when(F.col("at") == 0, F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))).otherwise("").alias("head"),
        F.when(attached, placeholder).otherwise(F.coalesce(escaped(F.col("part.text")), F.lit(""))).alias("body"),
        F.when(F.col("at") == F.col("parts") - 1, END).otherwise("").alias("tail"))
    whole = F.length("head") + F.length("body") + F.length("tail")
    parts = parts.withColumn("start", F.sum(whole).over(so_far) - F.length("body") - F.length("tail"))
    learn = (F.col("role") == "assistant") & ~F.col("attached")
    laid = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "row", "at", F.concat("head", "body", "tail").alias("text"),
        F.when(learn, F.struct("start", F.length("body").cast("long").alias("length"))).alias("span"),
        F.when(F.col("attached"), F.struct(F.col("body").alias("placeholder"), "part.type", "part.ref", "part.tokens")).alias("attachment"),
    ))).alias("parts"))
    return laid.select(
        "conv_id", F.array_join("parts.text", "").alias("formatted"), F.array_compact("parts.span").alias("loss_spans"),
        F.array_compact("parts.attachment").alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, t: a + F.coalesce(t, F.lit(0))))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``, unescaped."""
    def turn(piece: Column) -> Column:
        text = F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)
        return F.struct(unescaped(F.substring_index(piece, TEXT, 1)).alias("role"), unescaped(text).alias("text"))

    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def loss_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(F.col(formatted), s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain text ``turns`` (``text`` in place of ``content``) and digest what reads back."""
    chats = format_chats(turns.withColumn("content", text_part("text")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.withColumns({"turns": read_turns(), "loss": loss_text()}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
