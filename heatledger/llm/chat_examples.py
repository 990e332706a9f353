"""Training examples from conversations: one for every assistant reply.

Each example holds the turns before the reply as context and the reply as the only
text to learn from.  A turn is written as ``<turn>role``, a line break, its text and
``</turn>``.  Control strings inside a text are escaped reversibly, so no text can
end its turn or start another one.  Everything is done with SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is escaped, in this order; read back in reverse.
ESCAPES = [("\\", "\\0"), ("</turn", "\\1"), ("<turn", "\\2")]

TURN, END = "<turn>", "</turn>\n"


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def examples(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """``conversation, reply, text, loss_start, loss_length`` for every assistant turn.

    ``reply`` is the position of the reply, from 1; the loss covers ``loss_length``
    characters from ``loss_start`` (from 0).  A conversation that ends with another
    turn gets one more example with all turns and nothing to learn, so that no turn is
    lost.  Turns are ordered by number, then role and text, so repeated numbers have a
    fixed order; a missing number comes first.  NULL roles and texts are empty.
    A line break inside a role becomes a space.
    """
    turns = df.groupBy(conversation).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"),
        F.translate(F.coalesce(F.col(role), F.lit("")), "\n", " ").alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")))).alias("_turns"))
    marked = turns.withColumn("_marked", F.transform("_turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escaped(t["role"]), F.lit("\n")).alias("head"), escaped(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("learnt"))))
    ends = marked.withColumn("_ends", F.expr("""
        filter(sequence(1, size(_marked)), i -> _marked[i - 1].learnt or i = size(_marked))"""))
    each = ends.select(conversation, "_marked", F.explode("_ends").alias("reply"))
    before = F.array_join(F.transform(F.slice("_marked", F.lit(1), F.col("reply") - 1),
                                      lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return (each.withColumns({"_before": before, "_last": F.expr("_marked[reply - 1]")})
            .select(conversation, "reply",
                    F.concat("_before", "_last.head", "_last.body", F.lit(END)).alias("text"),
                    (F.length("_before") + F.length("_last.head")).alias("loss_start"),
                    F.when(F.col("_last.learnt"), F.length("_last.body")).otherwise(0).alias("loss_length")))


def read_back(made: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation the turns and the learnt texts, as read from its examples.

    Returns ``turns`` (role and text), ``learnt`` (the replies in order) and
    ``formatted_chars`` (the length of all its examples).
    """
    learnt = unescaped(F.expr("substring(text, loss_start + 1, loss_length)"))
    whole = made.groupBy(conversation).agg(
        F.max_by("text", "reply").alias("_whole"),
        F.sort_array(F.collect_list(F.struct("reply", learnt.alias("text")))).alias("_learnt"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"))
    pieces = whole.withColumn("_pieces", F.expr(f"filter(split(_whole, '{END[:-1]}\\n'), p -> p != '')"))
    role = lambda p: F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), "\n", 1)
    return pieces.select(
        conversation,
        F.transform("_pieces", lambda p: F.struct(
            unescaped(role(p)).alias("role"),
            unescaped(F.substr(p, F.length(role(p)) + len(TURN) + 2)).alias("text"))).alias("turns"),
        F.transform("_learnt", lambda t: t["text"]).alias("learnt"), "formatted_chars")


def digests(made: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what ``read_back`` finds, one row per conversation."""
    learnt = F.array_join("learnt", "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(made, conversation).select(
        conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")
