"""Format conversations rebuilt from an event log, with a reversible template.

The log holds what happened to each message of a conversation: streamed pieces
of text (``delta``), replacements of the whole text (``edit``) and new starts
(``regenerate``).  Folding the events in sequence gives the final messages,
which are then rendered with turn marks.  Characters that marks are made of are
escaped inside texts and roles, so no text can forge a mark and everything can
be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cohortmatch.llm.columns import let

TURN, ROLE_END, TURN_END = "### ", ": ", " </turn>\n"
# What stands for each reserved character; the backslash comes first when escaping and last when reading back.
ESCAPES = {"\\": "\\b", "#": "\\h", "<": "\\l", ":": "\\c"}


def escape(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def fold_events(log: DataFrame) -> DataFrame:
    """Final messages from a log of conv_id, seq, message, kind, role and text.

    Events apply in order of ``seq``; an event delivered more than once counts
    once.  An ``edit`` or ``regenerate`` drops what came before it.  The role is
    that of the last event that names one.  Null texts are empty and a message
    of only such events is an empty message.
    """
    events = log.select("conv_id", "seq", "message", "kind", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    pieces = F.sort_array(F.collect_list(F.struct("seq", "text")))
    folded = events.groupBy("conv_id", "message").agg(
        restart.alias("restart"), pieces.alias("pieces"), F.min("seq").alias("first_seq"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"))
    current = F.filter("pieces", lambda p: F.col("restart").isNull() | (p["seq"] >= F.col("restart")))
    return folded.select("conv_id", "message", "first_seq", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(current, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One text per conversation, and the spans of it that the loss is taken over.

    Messages follow each other by ``first_seq``.  ``loss_spans`` are code points,
    end exclusive, and cover exactly the escaped texts of one role.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(ROLE_END))
    body = escape(F.col("text"))
    turn = F.struct("first_seq", "message", head.alias("head"), body.alias("body"), (F.col("role") == learn_from).alias("learn"))
    rows = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "")

    def step(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        spans = F.when(t["learn"], F.array_append(state["spans"], F.struct(begin.alias("start"), end.alias("end")))).otherwise(state["spans"])
        return F.struct((end + len(TURN_END)).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return rows.select("conv_id", formatted.alias("formatted"), F.aggregate("turns", start, step, lambda s: s["spans"]).alias("loss_spans"))


def format_conversations(log: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Rebuild and render every conversation of an event log."""
    return render(fold_events(log), learn_from)


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    turns = F.filter(F.split(formatted, " </turn>\n", -1), lambda t: t != "")

    def turn(t: Column) -> Column:
        cut = F.instr(t, ROLE_END)
        return F.struct(unescape(F.substring(t, F.lit(len(TURN) + 1), cut - len(TURN) - 1)).alias("role"),
                        unescape(F.substring(t, cut + len(ROLE_END), F.length(t))).alias("text"))

    return F.transform(turns, turn)


def digests(rows: DataFrame) -> DataFrame:
    """Check sums of what can be read back from formatted conversations."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    parsed = rows.withColumn("turns", parse(F.col("formatted")))
    return parsed.select("conv_id", let(learned, lambda text: F.struct(
        F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(text).cast("long").alias("loss_chars"), F.sha2(text, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))).alias("d")).select("conv_id", "d.*")
