"""Training examples from conversations: one for each assistant turn.

An example holds all turns up to one reply, and only that reply is trained on.
Turns are written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  Control strings inside texts, also those of other templates,
get a backslash after their first character, which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
# Control strings of common chat templates, with any backslashes so far.
CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """``text`` without control strings; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _role(role: Column) -> Column:
    """A role on one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _plain_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def training_examples(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(conv_col, n_turns, formatted, loss_start, loss_chars), one row for each
    assistant turn.

    ``formatted`` holds the first ``n_turns`` turns; of its characters, the
    ``loss_chars`` after the first ``loss_start`` are the reply to train on.
    Turns that no assistant answers make one last example with nothing to train
    on, so every turn is in the output.  Equal turn numbers are ordered by role
    and text; a null role or text counts as empty; rows without a conversation
    id form one conversation.  A conversation must fit into one row, as its last
    example holds all of it.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    talks = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(OPEN), _role(t.role), F.lit("\n")).alias("head"),
            escape(t.text).alias("body"),
            (t.role == ASSISTANT).alias("reply"),
        ),
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.size("parts")),
        lambda i: F.element_at("parts", i).reply | (i == F.size("parts")),
    )
    shown = talks.select("conv", parts.alias("parts")).select("conv", "parts", F.explode(ends).alias("n_turns"))
    last = F.element_at("parts", F.col("n_turns"))
    before = F.transform(
        F.slice("parts", F.lit(1), F.col("n_turns") - 1), lambda p: F.concat(p.head, p.body, F.lit(CLOSE + "\n"))
    )
    context = F.concat(F.array_join(before, ""), last.head)
    return shown.select(
        "conv", "n_turns", context.alias("context"), last.body.alias("body"), last.reply.alias("reply")
    ).select(
        F.col("conv").alias(conv_col),
        F.col("n_turns").cast("long").alias("n_turns"),
        F.concat("context", "body", F.lit(CLOSE + "\n")).alias("formatted"),
        F.length("context").cast("long").alias("loss_start"),
        F.when(F.col("reply"), F.length("body")).otherwise(0).cast("long").alias("loss_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted example."""
    roles = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(_plain_role(r).alias("role"), unescape(t).alias("text")))


def read_reply(examples: DataFrame) -> Column:
    """The text that an example trains on, as it was said."""
    return unescape(
        F.substring(examples.formatted, (examples.loss_start + 1).cast("int"), examples.loss_chars.cast("int"))
    )
