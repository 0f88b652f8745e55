"""Formatting conversations into training windows of a token budget.

A conversation that doesn't fit is cut between turns.  Every window starts with
the conversation's system turn, repeats the last few turns before it as history,
and goes on with new turns.  Only the assistant's new turns are under the loss
mask, so each is learnt once.

A turn is written ``<|turn|>role``, a line break, its text and ``<|end|>`` with
a line break.  Where a text has ``<``, any backslashes and ``|``, one backslash
is added, which reading takes away; a line break inside a role is written as a
mark.  All other text stays as it is, and no text can pass for a mark.  Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.llm.staging import staged

TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]"
OPEN, CLOSE = "<|turn|>", "<|end|>\n"
ROLE_BREAK = "<|br|>"
_TURN = "struct<turn:bigint,role:string,text:string,tokens:bigint,old:int>"

# Greedy spans over the turns ``c`` (``known`` of them context) with prefix sums
# ``p``: a span closes before the turn that exceeds the budget.  ``h[i]`` is the
# first turn of the history that a span starting at ``i`` repeats.
_SPANS = """
aggregate(sequence(known, size(c) - 1),
  named_struct('done', cast(array() as array<struct<h:int,a:int,b:int>>), 'a', known),
  (s, i) -> if(i > s.a and lead + p[i + 1] - p[h[s.a]] > {budget},
    named_struct('done', concat(s.done, array(named_struct('h', h[s.a], 'a', s.a, 'b', i))), 'a', i), s),
  s -> concat(s.done, array(named_struct('h', h[s.a], 'a', s.a, 'b', size(c)))))
"""
# Character ranges of the new assistant texts within the window.
_LOSS = """
aggregate(turns, named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>)),
  (s, t) -> named_struct(
    'at', s.at + {marks} + char_length(t.role) + char_length(t.text),
    'spans', if(t.old = 0 and t.role = 'assistant', concat(s.spans, array(named_struct(
        'start', s.at + {head} + char_length(t.role),
        'end', s.at + {head} + char_length(t.role) + char_length(t.text)))), s.spans)),
  s -> s.spans)
"""


def escape(text: Column) -> Column:
    """Make marks inside a text ordinary text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The role or text that was written."""
    return F.regexp_replace(F.replace(text, F.lit(ROLE_BREAK), F.lit("\n")), r"<\\(\\*)\|", "<$1|")


def training_windows(turns: DataFrame, budget: int = 512, history: int = 96,
                     segment_turns: int = 64, history_turns: int = 4) -> DataFrame:
    """``conv_id``, ``segment``, ``window``, ``text``, ``loss_spans`` and
    ``n_repeated`` (leading turns seen before) for all ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``); other columns are ignored.

    A window has up to ``budget`` tokens (words and punctuation marks), history
    up to ``history`` tokens and ``history_turns`` turns; a turn that exceeds
    the budget alone is kept whole in a window of its own.  Turns are ordered by
    ``turn``, nulls first, then by role and text; repeated rows are separate
    turns.  Null roles and texts are empty.
    The first system turn is the one that is repeated.  Long conversations are
    worked on in segments of ``segment_turns`` turn numbers."""
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    text = F.coalesce("text", F.lit(""))
    item = F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"),
                    escape(text).alias("text"), F.regexp_count(text, F.lit(TOKEN)).cast("long").alias("tokens"),
                    F.lit(0).alias("old"))
    segment = F.floor(F.coalesce(F.col("turn"), F.lit(0)) / segment_turns)
    parts = staged(turns.groupBy("conv_id", segment.alias("segment")).agg(
        F.array_sort(F.collect_list(item)).alias("own")), "segments")
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    found = F.filter("own", lambda t: t.role == "system")
    context = (parts.select("conv_id", "segment", F.expr(f"slice(own, -least({history_turns}, size(own)), "
                                                         f"{history_turns})").alias("tail"),
                            F.get(found, F.lit(0)).alias("system"))
               .select("conv_id", "segment", F.last("tail").over(before).alias("tail"),
                       F.first("system", ignorenulls=True).over(before).alias("system"))
               .where("tail is not null"))
    old = F.expr(f"transform(tail, t -> cast(named_struct('turn', t.turn, 'role', t.role, 'text', t.text, "
                 f"'tokens', t.tokens, 'old', 1) as {_TURN}))")
    tail = F.coalesce(old, F.expr(f"cast(array() as array<{_TURN}>)"))
    spans = (parts.join(context, ["conv_id", "segment"], "left")
             .withColumn("c", F.concat(tail, "own")).withColumn("known", F.size(tail))
             .withColumn("system", F.coalesce("system", F.get(found, F.lit(0))))
             .withColumn("lead", F.coalesce("system.tokens", F.lit(0)))
             .withColumn("p", F.expr("transform(sequence(0, size(c)), i -> "
                                     "aggregate(slice(c, 1, i), 0L, (a, t) -> a + t.tokens))"))
             .withColumn("h", F.expr(f"transform(sequence(0, size(c)), i -> greatest(i - {history_turns}, "
                                     f"size(filter(p, (x, j) -> j < i and p[i] - x > {history}))))"))
             .select("conv_id", "segment", "c", "system",
                     F.posexplode(F.expr(_SPANS.format(budget=budget))).alias("window", "s")))
    again = ("transform(slice(c, s.h + 1, s.a - s.h), t -> named_struct('turn', t.turn, 'role', t.role, "
             "'text', t.text, 'tokens', t.tokens, 'old', 1))")
    present = "exists(slice(c, s.h + 1, s.b - s.h), t -> t = system or t = named_struct('turn', system.turn, " \
              "'role', system.role, 'text', system.text, 'tokens', system.tokens, 'old', 1))"
    start = (f"if(system is null or {present}, cast(array() as array<{_TURN}>), array(named_struct("
             "'turn', system.turn, 'role', system.role, 'text', system.text, 'tokens', system.tokens, 'old', 1)))")
    whole = spans.withColumn("turns", F.expr(f"concat({start}, {again}, slice(c, s.a + 1, s.b - s.a))"))
    shown = f"array_join(transform(turns, t -> concat('{OPEN}', t.role, '\\n', t.text, '<|end|>\\n')), '')"
    marks = _LOSS.format(marks=len(OPEN) + 1 + len(CLOSE), head=len(OPEN) + 1)
    return whole.select("conv_id", "segment", "window", F.expr(shown).alias("text"),
                        F.expr(marks).alias("loss_spans"),
                        F.size(F.filter("turns", lambda t: t.old == 1)).alias("n_repeated"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read the windows back: per ``conv_id`` the number and SHA-256 of its
    turns (role, line break, text, line break), length and SHA-256 of what is
    under the loss mask, and the characters of all windows."""
    pieces = F.expr(r"slice(split(text, '<\\|turn\\|>'), 2 + n_repeated, size(split(text, '<\\|turn\\|>')))")
    read = F.array_join(F.transform(pieces, lambda t: F.concat(unescape(
        F.substring(t, F.lit(1), F.char_length(t) - len(CLOSE))), F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("text"), s.start + 1, s.end - s.start))), "")
    rows = windows.select("conv_id", "segment", "window", F.size(pieces).alias("n"), read.alias("turns"),
                          loss.alias("loss"), F.char_length("text").cast("long").alias("chars"))
    listed = F.array_sort(F.collect_list(F.struct("segment", "window", "turns", "loss")))
    return (rows.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        listed.alias("w"))
            .select("conv_id", "n_turns", F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
                    F.char_length(F.array_join("w.loss", "")).cast("long").alias("loss_chars"),
                    F.sha2(F.array_join("w.loss", ""), 256).alias("loss_sha256"), "formatted_chars"))
