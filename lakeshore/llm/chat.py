"""Training examples from conversations: one per assistant reply, with all turns before it.

A turn is written as ``<|role|>``, a line break, its text, ``<|end|>`` and a line
break.  Inside roles and texts ``&``, ``<`` and ``[`` are written ``&amp;``,
``&lt;`` and ``&#91;``, and inside roles ``|`` is written ``&#124;``, so no text can hold a control string of this or a similar
template, and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))
ROLE_ESCAPES = (*ESCAPES, ("|", "&#124;"))  # a bar ends the role


def escaped(text: Column, escapes: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, written in escapes:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column, escapes: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, written in reversed(escapes):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def reply_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, formatted, loss_start, loss_length`` for every assistant reply.

    ``example`` counts from 0.  The loss mask, in characters of ``formatted``,
    covers the reply alone.  Turns after the last reply (or a conversation
    without replies) give one more example with an empty mask.  Turns are
    ordered by ``turn``, then role and text; a NULL role or text counts as empty.
    A conversation is put together in one task, as it has to fit a model's context.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit("<|"), escaped(t["role"], ROLE_ESCAPES), F.lit("|>\n")).alias("head"),
        escaped(t["text"]).alias("body"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    cut = written.select("conv_id", "turns", F.posexplode(ends).alias("example", "last"))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("last") - 1),
                                      lambda t: F.concat(t["head"], t["body"], F.lit("<|end|>\n"))), "")
    parts = cut.select("conv_id", "example", before.alias("context"), F.element_at("turns", F.col("last")).alias("reply"))
    return parts.select(
        "conv_id", "example", F.concat("context", "reply.head", "reply.body", F.lit("<|end|>\n")).alias("formatted"),
        (F.char_length("context") + F.char_length("reply.head")).alias("loss_start"),
        F.when(F.col("reply.role") == "assistant", F.char_length("reply.body")).otherwise(0).alias("loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns of an example as an array of ``(role, text)``."""
    written = F.split(formatted, r"<\|end\|>\n")
    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), lambda t: F.struct(
        unescaped(F.substring_index(F.substr(t, F.lit(3)), "|>\n", 1), ROLE_ESCAPES).alias("role"),
        unescaped(F.substr(t, F.instr(t, "|>\n") + 3)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each conversation's examples.

    The turns come from the last example, which holds all of them, and the
    trained text from the loss masks of all examples in order.
    """
    examples = reply_examples(conversations)
    read = examples.select(
        "conv_id", "example", F.char_length("formatted").alias("chars"), read_turns(F.col("formatted")).alias("turns"),
        unescaped(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length"))).alias("trained"))
    read = read.select("conv_id", "example", "chars", "trained", F.size("turns").cast("long").alias("n_turns"), F.sha2(
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("digest"))
    trained = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "trained"))), lambda x: x["trained"]), "")
    return (read.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max_by("digest", "example").alias("turns_sha256"),
        trained.alias("trained"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", "n_turns", "turns_sha256", F.char_length("trained").cast("long").alias("loss_chars"),
                F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"))
