"""Chat conversations as training examples, one per reply.

Every turn becomes ``<|im_start|>role``, a line break, its text and
``<|im_end|>``. A conversation is expanded at each turn of the trained role: the
example holds all turns before it as context and ends with that reply, the only
part that the loss counts. A conversation that doesn't end with such a reply
gives one more example that holds all of its turns and trains nothing.

Texts may hold the control strings of this or other templates. A backslash after
their first character makes them ordinary text, and one more where there are
some already, so reading an example gives back the text exactly.

Defined results: a null text or role is an empty one; turns of equal number are
ordered by role and text, null numbers first; repeated rows are repeated turns;
turns without a conversation id belong to none and are left out; an empty table
gives no examples.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates give a meaning of their own.
CONTROL_STRINGS = (
    TURN, END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>",
    "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_REST = "(?:" + "|".join(re.sub(r"([|\[\]])", r"\\\1", c[1:]) for c in CONTROL_STRINGS) + ")"
_ESCAPE = rf"[<\[](?=\\*+{_REST})"
_UNESCAPE = rf"(?<=[<\[])\\(?=\\*+{_REST})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPE), F.lit(r"$0\\"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_UNESCAPE), F.lit(""))


def format_conversations(turns: DataFrame, trained_role: str = "assistant", conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Examples of each conversation: its id, ``n_turns`` (turns in the example), ``text``, and
    the place of the trained reply in it, ``loss_start`` (from 1) and ``loss_chars`` (both null
    in an example that trains nothing)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col), F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
        .alias("said"))
    whole = rows.groupBy(conv_col).agg(F.sort_array(F.collect_list("said")).alias("said"))
    # A role is written as in a web address, so it holds neither line breaks nor control strings.
    written = whole.select(conv_col, F.transform("said", lambda t: F.struct(
        (t["role"] == trained_role).alias("trained"),
        F.concat(F.lit(TURN), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"))).alias("said"))
    count = F.size("said")
    ends = F.filter(F.sequence(F.lit(1), count),
                    lambda i: (i == count) | F.get("said", i - 1)["trained"])
    after = lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))
    example = written.select(conv_col, "said", F.explode(ends).alias("n_turns")).select(
        conv_col, "n_turns", F.get("said", F.col("n_turns") - 1).alias("last"),
        F.array_join(F.transform(F.slice("said", 1, F.col("n_turns") - 1), after), "").alias("context"))
    trained = F.col("last.trained")
    return example.select(
        conv_col, "n_turns", F.concat("context", after(F.col("last"))).alias("text"),
        F.when(trained, F.length("context") + F.length("last.head") + 1).alias("loss_start"),
        F.when(trained, F.length("last.body")).alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text, each with ``role`` and ``text``."""
    turns = F.split(text, re.sub(r"([|])", r"\\\1", TURN))
    line = lambda t: F.instr(t, "\n")
    return F.transform(F.slice(turns, 2, F.size(turns)), lambda t: F.struct(
        F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring(t, line(t) + 1, F.length(t) - line(t) - len(END) - 1)).alias("text")))


def read_reply(text: Column, start: Column, chars: Column) -> Column:
    """The trained reply of an example, null where it trains nothing."""
    return unescape(F.substring(text, start, chars))
