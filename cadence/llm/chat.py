"""Chat texts from reply trees: the best branch of each tree, formatted as one conversation.

Everything is DataFrame operations. Self-joins that double their reach find the way from every message to
its root, so that a tree of depth n takes log2(n) joins; branches are ranked by the scores on their way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.sources.storage import stored

#: A turn is <|role|>, a line break, the text, and <|end|> with a line break.
OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
#: Turns that are joined to one text before the texts of a conversation are.
TURNS_AT_ONCE = 64


def escaped(text: Column) -> Column:
    """The text without ``<|``: a backslash parts the signs, one more where backslashes do already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escaped_role(role: Column) -> Column:
    """The role without ``<|``, nor the ``|>`` that ends it."""
    return F.regexp_replace(escaped(role), r"\|(\\*)>", r"|\\$1>")


def unescaped_role(role: Column) -> Column:
    return unescaped(F.regexp_replace(role, r"\|\\(\\*)>", "|$1>"))


def replies_in_order(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``): each answers the one before.

    Rows are taken by turn, nulls first; those with the same turn by role and text. None is left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select("conv_id", "turn", "role", "text").withColumn("message", F.row_number().over(order))
            .select("conv_id", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best ways from a root to a leaf of each tree.

    ``messages`` has ``conv_id``, ``message`` (unique in its tree), ``parent`` (null for a root) and
    ``score``. Ways are ranked by their mean score, ties by the leaf's number; a null score counts as 0. Adds
    ``branch`` (from 1), ``up`` (messages between this one and the leaf) to ``conv_id`` and ``message``.
    """
    first = stored(messages.select("conv_id", "message", F.col("parent").alias("to"), F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).alias("steps")), "leaps")
    # messages whose way has reached the root take part in later joins only as goals of others
    ended, leaps = first.where("to IS NULL"), [first.where("to IS NOT NULL")]
    while not leaps[-1].isEmpty():
        last = leaps[-1]
        further = last.unionByName(ended).select(
            "conv_id", F.col("message").alias("to"), F.col("to").alias("next"), F.col("total").alias("more"), F.col("steps").alias("more_steps"))
        longer = stored(last.join(further, ["conv_id", "to"], "left").select(
            "conv_id", "message", F.col("next").alias("to"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("more_steps", F.lit(0))).alias("steps")), "leaps")
        ended = ended.unionByName(longer.where("to IS NULL"))
        leaps.append(longer.where("to IS NOT NULL"))
    answered = messages.where("parent IS NOT NULL").select("conv_id", F.col("parent").alias("message")).distinct()
    rank = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("steps")), "message")
    way = (ended.join(answered, ["conv_id", "message"], "left_anti").withColumn("branch", F.row_number().over(rank))
           .where(F.col("branch") <= branches).select("conv_id", "branch", "message", F.lit(0).alias("up")))
    for power in reversed(range(len(leaps) - 1)):
        higher = way.join(leaps[power], ["conv_id", "message"]).select(
            "conv_id", "branch", F.col("to").alias("message"), (F.col("up") + (1 << power)).alias("up"))
        way = stored(way.unionByName(higher), "way")
    return way


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``conv_id``, ``branch``, ``formatted`` and ``loss_spans``, one row for each chosen branch.

    ``loss_spans`` lists start and end, in characters, of the assistant's texts as they stand in
    ``formatted``. Null roles and texts are empty; control strings in them are escaped.
    Messages with a null ``conv_id`` are one conversation.
    """
    # joins match a structure that holds a null, but not the null itself
    messages = messages.withColumn("conv_id", F.struct("conv_id"))
    path = Window.partitionBy("conv_id", "branch").orderBy(F.desc("up"))
    turns = (best_branches(messages, branches).join(messages.select("conv_id", "message", "role", "text"), ["conv_id", "message"])
             .withColumn("head", F.concat(F.lit(OPEN), escaped_role(F.coalesce("role", F.lit(""))), F.lit(CLOSE)))
             .withColumn("body", escaped(F.coalesce("text", F.lit(""))))
             .withColumn("turn", F.concat("head", "body", F.lit(END)))
             .withColumn("at", F.row_number().over(path))
             .withColumn("start", F.sum(F.length("turn").cast("long")).over(path) - F.length("body") - len(END)))
    span = F.when(F.col("role") == "assistant", F.struct("start", (F.col("start") + F.length("body")).alias("end")))
    some = turns.groupBy("conv_id", "branch", F.floor(F.col("at") / TURNS_AT_ONCE).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("at", "turn"))).alias("turns"), F.sort_array(F.collect_list(span)).alias("spans"))
    some = some.select("conv_id", "branch", "part", F.array_join("turns.turn", "").alias("turn"), "spans")
    return some.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(F.struct("part", "turn", "spans"))).alias("parts")).select(
        "conv_id.conv_id", "branch", F.array_join("parts.turn", "").alias("formatted"), F.flatten("parts.spans").alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``branch``, ``turns`` (role and text) and ``loss_texts``, read back from formatted texts."""
    parts = F.filter(F.split("formatted", r"<\|end\|>\n"), lambda part: part != "")
    turn = lambda part: F.struct(
        unescaped_role(F.substring_index(F.substring(part, len(OPEN) + 1, 2**31 - 1), CLOSE, 1)).alias("role"),
        unescaped(F.substring(part, F.instr(part, CLOSE) + len(CLOSE), F.length(part))).alias("text"))
    loss = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return formatted.select("conv_id", "branch", "formatted", F.transform(parts, turn).alias("turns"), loss.alias("loss_texts"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain conversations and returns digests of what their formatted texts hold."""
    read = read_conversations(format_conversations(replies_in_order(turns)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
