"""Chat formatting of reply trees.

Messages form trees: each names the message it replies to. Repeated self-joins
double the distance that every message looks up its tree, so a few joins give
each its root, depth and path score, however deep the tree. Leaves are ranked by
score, the chosen ones mark the messages on their way to the root by the same
stored jumps, and each chosen path becomes one conversation text.

A turn is written as ``### <role>: <text> </turn>``. The template's own strings
are escaped inside roles and texts, so a text is read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.components import stored

OPEN, ROLE_END, TURN_END = "### ", ": ", " </turn>\n"
ESCAPED = r"(\\|###|: |</turn>)"
TURN = re.compile(r"### ((?:[^\\:]|\\.|:(?! ))*): ((?:[^\\<]|\\.|<(?!/turn>))*) </turn>\n", re.DOTALL)
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """`text` with a backslash before every string of the template."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), ESCAPED, r"\\$1")


def unescape(text: str) -> str:
    return re.sub(r"\\" + ESCAPED, r"\1", text)


def reply_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best root-to-leaf paths of reply trees.

    `messages` has node, parent (long; a null or unknown parent makes a root)
    and score. A path's score is the sum of its messages' scores. Returns
    (path, node, depth): the `per_tree` best leaves of each tree, ties to the
    smaller leaf, each with its messages from the root (depth 0) on. Messages
    whose parents form a circle belong to no tree and are left out.
    """
    known = messages.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    start = messages.join(known, "parent", "left").select(
        "node", F.when(F.col("known"), F.col("parent")).alias("up"), score.alias("total"), F.lit(1).cast("long").alias("steps")
    )
    jumps = [stored(start, "replies")]
    size = jumps[0].count()
    whole = jumps[0].filter("up is null")  # messages summed up as far as their root
    while 2 ** (len(jumps) - 1) <= size and jumps[-1].filter("up is not null").limit(1).count():
        open_ = jumps[-1].filter("up is not null")  # only these look further
        a, b = open_.alias("a"), open_.unionByName(whole).alias("b")
        further = a.join(b, F.col("a.up") == F.col("b.node")).select(
            "a.node", "b.up", (F.col("a.total") + F.col("b.total")).alias("total"), (F.col("a.steps") + F.col("b.steps")).alias("steps")
        )
        jumps.append(stored(further, "replies"))
        whole = whole.unionByName(jumps[-1].filter("up is null"))  # what never gets there runs in circles
    leaves = whole.join(messages.select(F.col("parent").alias("node")), "node", "left_anti")
    paths = leaves.select(F.col("node").alias("path"), "node", "total", (F.col("steps") - 1).alias("depth"))
    for jump in reversed(jumps[:-1]):  # each marked message also marks the one a jump above it
        above = paths.join(jump.select("node", "up", "steps"), "node").filter("up is not null")
        above = above.select("path", F.col("up").alias("node"), "total", (F.col("depth") - F.col("steps")).alias("depth"))
        paths = stored(paths.unionByName(above), "paths")
    roots = paths.filter("depth = 0").select("path", "total", F.col("node").alias("root"))
    best = Window.partitionBy("root").orderBy(F.desc("total"), "path")
    chosen = roots.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= per_tree)
    return paths.join(chosen.select("path"), "path").select("path", "node", "depth")


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """(path, conversation): every path of `reply_paths` as one text, from
    `messages` (node, role, text). Null roles and texts are empty."""
    turn = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(ROLE_END), escape(F.col("text")), F.lit(TURN_END))
    turns = paths.join(messages.select("node", turn.alias("turn")), "node")
    ordered = F.array_sort(F.collect_list(F.struct("depth", "turn")))
    return turns.groupBy("path").agg(F.concat_ws("", ordered["turn"]).alias("conversation"))


def read_turns(conversation: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn; the span is the escaped text's."""
    return [(unescape(m[1]), unescape(m[2]), *m.span(2)) for m in TURN.finditer(conversation)]


def read_back(formatted: DataFrame) -> DataFrame:
    """What the texts of `formatted` (path, conversation) hold: turns, their
    digest, and the text under the loss mask (assistant texts)."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for path, conversation in zip(frame.path, frame.conversation, strict=True):
                turns = read_turns(conversation)
                every = "".join(f"{role}\n{text}\n" for role, text, *_ in turns)
                loss = "".join(text for role, text, *_ in turns if role == TRAINED_ROLE)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (every, loss)]
                spans = [(start, end) for role, _, start, end in turns if role == TRAINED_ROLE]
                rows.append((path, len(turns), digests[0], len(loss), digests[1], len(conversation), spans))
            yield pd.DataFrame(rows, columns=[c.split(" ")[0] for c in READ.split(", ")])

    return formatted.select("path", "conversation").mapInPandas(read, READ)


READ = (
    "path long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, loss_spans array<struct<start:int,end:int>>"
)


def conversations_as_replies(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as messages of reply trees:
    every turn replies to the one before it.

    Repeated turn numbers are ordered by role and text, null turns come first.
    """
    part = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = stored(turns.withColumn("node", F.monotonically_increasing_id()), "turns")
    return numbered.withColumn("parent", F.lag("node").over(part)).withColumn("score", F.lit(1.0))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation formatted as one text and read back."""
    messages = stored(conversations_as_replies(turns), "messages")
    read = read_back(format_paths(reply_paths(messages), messages))
    ids = messages.select(F.col("node").alias("path"), "conv_id")
    return read.join(ids, "path").select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "loss_spans"
    )
