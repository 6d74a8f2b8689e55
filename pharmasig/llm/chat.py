"""Conversations as training windows of a limited number of tokens.

A running sum of the turns' tokens cuts each conversation between turns. Every window
repeats the conversation's system turn and some of the latest turns before it; what is
repeated is context only, so each assistant turn is a target once.

A turn is written ``<|start|>role<|message|>text<|end|>``. Control strings inside a role
or text, those of other common templates included, are broken up by a backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
# What opens a control string: <| of any template, <s>, </s>, [INST] and [/INST].
_OPENS = r"(<(?=\||/?s>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    """``text`` without control strings; backslashes are doubled."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _OPENS, r"$1\\")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(F.regexp_replace(text, r"([<\[])\\(?!\\)", "$1"), r"\\\\", r"\\")


def estimated_tokens(text: Column) -> Column:
    """A quarter of the UTF-8 bytes, one at least."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(text) / 4)).cast("long")


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256, tokens=estimated_tokens) -> DataFrame:
    """Windows of all conversations: ``conv_id``, ``window`` (from 0), ``context``, ``formatted``, ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tokens`` gives the tokens of
    a written turn. A window holds ``budget`` tokens at most, unless a single turn or the
    system turn leaves no room for that; turns are never cut. Up to ``history`` tokens of whole
    turns are repeated. ``context`` counts the turns at the start that earlier windows
    hold too. ``loss`` has the first character and end of each target in ``formatted``.

    Only a first turn of role ``system`` is repeated throughout. Null roles and texts are
    empty. Turns without a number come first; equal numbers, repeated rows among
    them, follow by role and text. Rows without conv_id are one conversation. Other columns
    are ignored.
    """
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "role", "text")
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    turns = turns.withColumn("number", F.row_number().over(in_order)).withColumn("turns", F.count("*").over(conversation))
    turns = turns.withColumn("part", F.struct(written.alias("head"), escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("learn")))
    turns = turns.withColumn("tokens", tokens(F.concat("part.head", "part.body", F.lit(END))))
    system = (F.col("number") == 1) & (F.col("turns") > 1) & (F.col("role") == "system")
    turns = turns.select("conv_id", "number", "part", "tokens", system.alias("is_system"))
    first = F.max(F.when(F.col("is_system"), F.struct("tokens", "part"))).over(conversation)
    turns = turns.withColumn("system", first).filter("not is_system").drop("is_system")

    # Turns that begin in one stretch of half the room form a window; one longer than that is alone.
    by_number = conversation.orderBy("number")
    before = F.sum("tokens").over(by_number.rowsBetween(Window.unboundedPreceding, -1))
    room = F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0))
    turns = turns.withColumn("at", F.coalesce(before, F.lit(0))).withColumn("stretch", F.greatest(F.lit(1), F.floor(room / 2)))
    turns = turns.withColumn("block", F.floor(F.col("at") / F.col("stretch"))).withColumn("alone", F.col("tokens") > F.col("stretch"))
    turns = turns.withColumn("opens", F.coalesce(F.struct("block", "alone") != F.lag(F.struct("block", "alone")).over(by_number), F.lit(True)))
    turns = turns.withColumn("window", F.sum(F.col("opens").cast("long")).over(by_number) - 1)
    latest = F.collect_list(F.struct("number", "part")).over(conversation.orderBy("at").rangeBetween(-history, -1))
    turns = turns.withColumn("latest", F.when(F.col("opens"), latest))

    windows = turns.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("number", "part"))).alias("new"), F.first("latest", ignorenulls=True).alias("latest"), F.first("system").alias("system")
    )
    opening = F.when(F.col("system").isNull(), F.array().cast("array<struct<head: string, body: string, learn: boolean>>")).otherwise(F.array("system.part"))
    masked = F.concat(opening, F.expr("transform(array_sort(latest), x -> x.part)"))
    windows = windows.select(
        "conv_id", "window", F.transform(masked, lambda x: F.struct(x.head, x.body, F.lit(False).alias("learn"))).alias("old"), F.expr("transform(new, x -> x.part)").alias("new"),
        F.when(F.col("window") > 0, F.size(masked)).otherwise(0).alias("context"),
    ).withColumn("parts", F.concat("old", "new"))
    spans = F.expr(f"""
        aggregate(parts, named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, end: int>>)),
          (s, p) -> named_struct(
            'at', s.at + char_length(p.head) + char_length(p.body) + {len(END)},
            'spans', if(p.learn, concat(s.spans, array(named_struct('start', s.at + char_length(p.head), 'end', s.at + char_length(p.head) + char_length(p.body)))), s.spans)),
          s -> s.spans)""")
    text = F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.body, F.lit(END))), "")
    return windows.select("conv_id", "window", "context", text.alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns written in a window: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.transform(turns, lambda x: F.struct(
        unescape(F.substring(F.substring_index(x, MESSAGE, 1), len(START) + 1, 1 << 30)).alias("role"), unescape(F.substring_index(x, MESSAGE, -1)).alias("text")
    ))


def read_targets(formatted: Column, loss: Column) -> Column:
    """The texts under a window's loss mask, in order."""
    return F.transform(loss, lambda s: unescape(F.substr(formatted, s.start + 1, s.end - s.start)))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say when read back.

    ``n_turns`` and ``turns_sha256`` (of role, newline, text, newline for each turn) leave out
    repeated turns; ``loss_chars`` and ``loss_sha256`` are of all targets in a row;
    ``formatted_chars`` and ``n_windows`` measure the windows.
    """
    turns = F.slice(read_turns(F.col("formatted")), F.col("context") + 1, F.lit(1 << 30))
    read = windows.select("conv_id", "window", F.length("formatted").alias("chars"), turns.alias("turns"), F.array_join(read_targets(F.col("formatted"), F.col("loss")), "").alias("targets"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = read.select("conv_id", "chars", F.size("turns").alias("n"), F.struct("window", lines.alias("lines"), "targets").alias("w"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"), F.sort_array(F.collect_list("w")).alias("w"))
    targets = F.array_join("w.targets", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("w.lines", ""), 256).alias("turns_sha256"), F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"), "formatted_chars", "n_windows",
    )
