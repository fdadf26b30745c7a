"""Chat formatting: one training example for every assistant turn.

An example holds the conversation up to and including one assistant turn, and
only that turn's text is trained on.  Turns are marked as

    <|im_start|>role
    text<|im_end|>

A text that contains ``<|`` gets a backslash in between (``<\\|``), one more where
backslashes stand there already, so no text can open or close a turn and every
text can be read back exactly.  Everything is a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _concat(parts: Column) -> Column:
    return F.array_join(parts, "")


def chat_examples(turns: DataFrame) -> DataFrame:
    """``(conv_id, example, n_turns, text, loss_start, loss_length)`` from rows of ``(conv_id, turn, role, text)``.

    ``loss_start`` (from 0) and ``loss_length`` give the characters trained on.
    ``example`` counts the assistant turns of a conversation from 0.  A
    conversation without any has one example, all context, that trains nothing;
    turns after the last assistant turn end up in no other example and are kept
    in a last one of the same kind.  Turns are ordered by ``turn`` (null first),
    then role and text; repeated rows all stay.  Null roles and texts are empty;
    rows whose ``conv_id`` is null form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
    talks = talks.select("conv_id", F.size("turns").alias("n"), F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("answers"), head(t).alias("head"), escape(t["text"]).alias("body"))).alias("turns"))
    answers = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: F.get(F.col("turns"), i - 1)["answers"])
    rest = F.when(F.coalesce(F.element_at("turns", -1)["answers"], F.lit(False)), F.array().cast("array<int>")).otherwise(F.array(F.col("n")))
    talks = talks.select("conv_id", "turns", F.posexplode(F.concat(answers, rest)).alias("example", "n_turns"))
    last = F.get(F.col("turns"), F.col("n_turns") - 1)
    context = F.concat(_concat(F.transform(F.slice("turns", F.lit(1), F.col("n_turns") - 1),
                                           lambda t: F.concat(t["head"], t["body"], F.lit(END)))), last["head"])
    parts = talks.select("conv_id", "example", "n_turns", context.alias("context"), last["body"].alias("body"), last["answers"].alias("answers"))
    return parts.select("conv_id", "example", "n_turns", F.concat("context", "body", F.lit(END)).alias("text"),
                        F.length("context").alias("loss_start"), F.when(F.col("answers"), F.length("body")).otherwise(0).alias("loss_length"))


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of ``(role, text)``."""
    pieces = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)

    def parse(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, parse)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Each conversation as read back from its examples: counts and checksums of its turns and of the text trained on.

    ``turns_sha256`` covers role, line break, text and line break of every turn,
    ``loss_sha256`` the assistant texts in order; ``formatted_chars`` counts the
    characters of all examples.
    """
    examples = chat_examples(turns)
    trained = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))
    talks = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"))
    talks = talks.select("conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"), _concat(F.col("trained.text")).alias("trained"))
    spoken = _concat(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return talks.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
