"""Reply trees to chat transcripts.

Messages point to the one they answer. Self-joins that double their reach each time give
every message its root and the summed score of the branch that ends there, in as many steps
as the logarithm of the deepest thread. Branches are ranked by score, and each chosen one
is written as one conversation with marked turns and a mask over the assistant's texts.

All steps are DataFrame operations; message ids travel alone until a branch is chosen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportflow.runtime import materialize, new_workspace

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|nl|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Break every ``<|`` with a backslash, adding one to those that are broken already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def reply_steps(messages: DataFrame, path: str) -> list[DataFrame]:
    """Tables of ``message_id``, ``up`` (the message 1, 2, 4 ... replies above) and ``gain``.

    ``gain`` sums the scores from the message up to, but without, ``up``; it covers the
    whole branch where ``up`` is NULL. A message whose parent doesn't exist is a root. Each
    table but the first holds only messages that had an ``up`` in the one before.
    """
    ids = messages.select("tree_id", "message_id")
    parents = ids.select("tree_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    step = messages.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", "up", F.coalesce("score", F.lit(0.0)).cast("double").alias("gain")
    )
    steps = [materialize(step, f"{path}/0")]
    # Messages that answer each other in a circle never reach a root; the row count bounds the search.
    for turn in range(1, steps[0].count().bit_length() + 1):
        last = steps[-1].where("up is not null")
        if last.isEmpty():
            break
        above = reduce(DataFrame.union, (s.where("up is null") for s in steps), last).select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("gain").alias("more"))
        longer = last.join(above, ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("gain") + F.coalesce("more", F.lit(0.0))).alias("gain")
        )
        steps.append(materialize(longer, f"{path}/{turn}"))
    return steps


def _wrapped(messages: DataFrame) -> DataFrame:
    """``tree_id`` in a struct, which joins find equal to itself even if the id is NULL."""
    return messages.withColumn("tree_id", F.struct("tree_id"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on each tree's ``branches`` best root-to-leaf paths.

    ``messages``: ``tree_id``, ``message_id`` (unique in its tree), ``parent_id``, ``score``.
    A branch's score is the sum of its messages' scores (NULL: 0); ties go to the smaller
    leaf id. Returns ``tree_id``, ``branch`` (from 1), ``message_id`` and ``above``, the
    number of messages between it and the leaf. Messages in or below a circle of replies
    have no root and are left out. Messages whose ``tree_id`` is NULL are one tree.
    """
    messages, path = _wrapped(messages), new_workspace(messages.sparkSession, "replies")
    steps = reply_steps(messages, path)
    answered = messages.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = reduce(DataFrame.union, (s.where("up is null") for s in steps)).join(answered, ["tree_id", "message_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("gain"), "message_id"))
    found = leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("tree_id", "branch", "message_id", F.lit(0).alias("above"))
    found = materialize(found, f"{path}/leaves")
    for i, step in reversed(list(enumerate(steps))):
        jump = step.where("up is not null").select("tree_id", "message_id", "up")
        above = found.join(jump, ["tree_id", "message_id"]).select("tree_id", "branch", F.col("up").alias("message_id"), (F.col("above") + (1 << i)).alias("above"))
        # Both sides grow out of the last step: written, the plan stays as small as one join.
        found = found.union(materialize(above, f"{path}/branches{i}"))
    return found.withColumn("tree_id", F.col("tree_id.tree_id"))


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One transcript per chosen branch: ``tree_id``, ``branch``, ``formatted``, ``loss_mask``.

    ``messages`` holds ``role`` and ``text`` besides the columns of ``best_branches``; NULL
    counts as empty and other columns are ignored. ``loss_mask`` lists start and length, in
    characters of ``formatted``, of the assistant's texts.
    """
    messages = _wrapped(messages)
    chosen = best_branches(messages, branches).join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", NEWLINE)
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turns = chosen.select(
        "tree_id", "branch", "above", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"),
        (F.coalesce("role", F.lit("")) == ASSISTANT).alias("learn"),
    ).withColumn("turn", F.concat("head", "body", F.lit(f"{END}\n")))
    upto = F.sum(F.length("turn")).over(Window.partitionBy("tree_id", "branch").orderBy(F.desc("above")))
    start = upto - F.length("turn") + F.length("head")
    placed = turns.select("tree_id", "branch", "turn", "learn", start.alias("start"), F.length("body").alias("length"))
    rows = placed.groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(F.struct("start", "length", "learn", "turn"))).alias("turns"))
    return rows.select(
        "tree_id.tree_id", "branch", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["length"])).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript as (role, text), as they were before formatting."""
    turns = F.split(formatted, r"<\|im_end\|>\n", -1)
    head = len(START) + 1
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            unescape(F.regexp_replace(F.substring_index(F.substring(t, head, 1 << 30), "\n", 1), r"<\|nl\|>", "\n")).alias("role"),
            unescape(F.regexp_replace(t, r"\A[^\n]*\n", "")).alias("text"),
        ),
    )


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_mask, lambda m: unescape(F.substring(formatted, (m["start"] + 1).cast("int"), m["length"])))


def linear_threads(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Each turn answers the one before it. Turns with equal or NULL numbers are ordered by
    role and text, so repeated rows stay and get a fixed place.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("bigint")
    return turns.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"), "role", "text").select(
        "tree_id", "message_id", (F.col("message_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")
    )


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Checksums of transcripts as read back from their text: turns, learned texts, lengths."""
    read = transcripts.select(
        F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_learned(F.col("formatted"), F.col("loss_mask")), "").alias("learned"),
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
