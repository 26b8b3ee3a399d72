"""Chat formatting: conversations as one templated text each, with the spans that
training takes its loss from.

A conversation is written as segments of adjacent turns with one role::

    <|im_start|>user<|im_sep|>first text<|im_next|>second text<|im_end|>

Everything is DataFrame expressions: the turns of a conversation are collected as
structs, sorted, merged by role with array functions and concatenated. Inside roles
and texts every ``<|`` is written ``<||``, so no text can hold a marker, and reading
back removes the added bar again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` with control openings made harmless; null counts as empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted`` and ``loss_spans``, an array of (start, length)
    in code points, one span for each assistant text. Turns are sorted by turn, then
    role and text, so ties and repeated rows have a fixed order and all stay; a null
    turn comes first, a null role or text is empty. Turns of a null conv_id form one
    conversation. No rows give no rows; other columns are ignored."""
    rows = turns.select(
        "conv_id", F.struct("turn", escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text")).alias("t")
    )
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    # The text in front of each turn says whether it opens a segment or continues one.
    opened = sorted_turns.withColumn(
        "parts",
        F.transform(
            "ts",
            lambda t, i: F.struct(
                F.when(
                    (i > 0) & (F.get(F.col("ts"), i - 1)["role"] == t["role"]), F.lit(NEXT)
                )
                .otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(START), t["role"], F.lit(SEP)))
                .alias("lead"),
                t["role"].alias("role"),
                t["text"].alias("text"),
            ),
        ),
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def step(acc: Column, p: Column) -> Column:
        begin = acc["at"] + F.length(p["lead"])
        size = F.length(p["text"]).cast("long")
        mine = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct(
            (begin + size).alias("at"),
            F.when(p["role"] == "assistant", F.concat(acc["spans"], mine)).otherwise(acc["spans"]).alias("spans"),
        )

    return opened.select(
        "conv_id",
        F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["lead"], p["text"])), ""), F.lit(END)).alias("formatted"),
        F.aggregate("parts", start, step)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of (role, text)."""
    segments = F.split(F.substring(formatted, len(START) + 1, 2147483647), r"<\|im_end\|>(?:<\|im_start\|>|$)")
    segments = F.slice(segments, 1, F.size(segments) - 1)

    def turns(segment: Column) -> Column:
        role = unescaped(F.substring_index(segment, SEP, 1))
        texts = F.split(F.substring(segment, F.length(F.substring_index(segment, SEP, 1)) + len(SEP) + 1, F.lit(2147483647)), r"<\|im_next\|>")
        return F.transform(texts, lambda x: F.struct(role.alias("role"), unescaped(x).alias("text")))

    return F.flatten(F.transform(segments, turns))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of what :func:`format_conversations` wrote, read back
    from its output: conv_id, n_turns, turns_sha256 (role, newline, text, newline
    per turn), loss_chars and loss_sha256 of the text under the loss mask, and
    formatted_chars."""
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("ts"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    lines = F.transform("ts", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("ts").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
