"""Conversations for chat training from trees of replies.

Messages reply to one another, so each branch of a tree is a conversation of its
own. Self-joins that double their reach at every round find the ancestor 1, 2,
4, ... steps up. With them every leaf walks to its root and collects the branch's
score; the best branches of each tree are chosen, and the same tables list the
messages of the chosen paths. Only ids take part; texts join at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import LARGE_SHARE, stage


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written: every turn is ``before`` role ``between``
    text ``after``, and a line break. A control string or ``\\`` inside a role or
    text gets a ``\\`` in front, so that turns can be read back unchanged."""

    before: str = "### "
    between: str = ": "
    after: str = " </turn>"

    def escape(self, value: str | None, *controls: str) -> str:
        found = "|".join(re.escape(c.strip()) for c in controls)
        return re.sub(rf"(?=\\|{found})", r"\\", value or "")  # also where control strings overlap

    def write(self, turns: list[dict]) -> tuple[str, list[dict]]:
        """The conversation, and where its trained texts lie (in characters)."""
        out, length, loss = [], 0, []
        for turn in turns:
            head = self.before + self.escape(turn["role"], self.before, self.between, self.after) + self.between
            text = self.escape(turn["text"], self.before, self.after)
            if turn["trained"]:
                loss.append({"start": length + len(head), "length": len(text)})
            out.append(f"{head}{text}{self.after}\n")
            length += len(out[-1])
        return "".join(out), loss

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read(self, conversation: str) -> list[tuple[str, str]]:
        """Role and text of every turn of a written conversation."""
        value = r"((?:[^\\]|\\.)*?)"
        turn = "".join([re.escape(self.before), value, re.escape(self.between), value, re.escape(f"{self.after}\n")])
        return [(self.unescape(role), self.unescape(text)) for role, text in re.findall(turn, conversation, re.DOTALL)]


def ancestors(replies: DataFrame) -> list[DataFrame]:
    """Tables (tree_id, id, up, total): the message 1, 2, 4, ... steps above
    each message that has one, and the scores from the message up to it, which
    is not counted. ``replies`` is the first of them.

    Replies that form a loop never reach a root. The last table then names
    all messages in or below a loop; otherwise it is empty.
    """
    tables = [stage(replies, "replies")]
    most = tables[0].count()
    while 2 ** (len(tables) - 1) <= most and not tables[-1].isEmpty():
        last = tables[-1]
        further = last.select("tree_id", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        doubled = last.join(further, ["tree_id", "up"]).select("tree_id", "id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"))
        tables.append(stage(doubled, "replies"))
    return tables


def best_paths(messages: DataFrame, branches: int) -> tuple[DataFrame, DataFrame]:
    """The messages of the best paths of every tree: tree_id, branch (from 1),
    id, and place (from 0, the root); and all messages, with their ids alone."""
    nodes = stage(
        messages.select("tree_id", F.col("message_id").alias("id"), "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
        .filter("tree_id is not null and id is not null").groupBy("tree_id", "id")
        .agg(F.min("parent_id").alias("parent_id"), F.max("score").alias("score")), "messages",
    )
    known = nodes.select("tree_id", F.col("id").alias("up"))
    replies = nodes.withColumnRenamed("parent_id", "up").join(known, ["tree_id", "up"], "left_semi")
    *tables, looped = ancestors(replies.select("tree_id", "id", "up", F.col("score").alias("total")))

    answered = tables[0].select("tree_id", F.col("up").alias("id")) if tables else looped.select("tree_id", "id")
    walk = nodes.join(answered, ["tree_id", "id"], "left_anti").join(looped, ["tree_id", "id"], "left_anti").select(
        "tree_id", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("steps"), F.lit(0.0).alias("sum")
    )
    for k, table in reversed(list(enumerate(tables))):
        walk = walk.join(table, ["tree_id", "id"], "left").select(
            "tree_id", "leaf", F.coalesce("up", "id").alias("id"),
            (F.col("steps") + F.when(F.col("up").isNotNull(), 2**k).otherwise(0)).alias("steps"),
            (F.col("sum") + F.coalesce("total", F.lit(0.0))).alias("sum"),
        )
    scored = walk.join(nodes.select("tree_id", "id", "score"), ["tree_id", "id"]).withColumn(
        "mean", (F.col("sum") + F.col("score")) / (F.col("steps") + 1)
    )
    best = Window.partitionBy("tree_id").orderBy(F.desc("mean"), F.desc("steps"), "leaf")
    chosen = scored.withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= branches)

    # Each path starts as its leaf and fills up from long steps to short ones.
    path = stage(chosen.select("tree_id", "branch", F.col("leaf").alias("id"), F.col("steps").alias("place")), "branches")
    for k, table in reversed(list(enumerate(tables))):
        here, above = F.struct("id", "place"), F.struct(F.col("up").alias("id"), (F.col("place") - 2**k).alias("place"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))
        path = path.join(table, ["tree_id", "id"], "left").select("tree_id", "branch", F.inline(both))
    return path, nodes


def path_turns(texts: DataFrame, paths: DataFrame, *spread: str) -> DataFrame:
    """The turns of every path in order. Texts and the places of their messages
    meet in one table dealt out by ``spread``: unlike a join, this lets texts
    dealt out by tree stay where they are when paths are put together."""
    at = F.sort_array(F.collect_list(F.struct("branch", "place"))).alias("at")
    places = paths.repartition(*spread).groupBy("tree_id", "id").agg(at)
    met = texts.unionByName(places, allowMissingColumns=True).repartition(*spread)
    message = Window.partitionBy("tree_id", "id")
    placed = met.withColumn("places", F.first("at", ignorenulls=True).over(message)).filter("at is null and places is not null")
    turn = F.struct("place", "role", "text", (F.col("best") & F.col("role").eqNullSafe("assistant")).alias("trained"))
    return (
        placed.select("tree_id", "role", "text", F.col("places")[0]["branch"].alias("least"), F.inline("places"))
        .withColumn("best", F.col("branch") == F.col("least"))
        .groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )


def conversations(messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per chosen path: tree_id, branch, text and loss.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. A message whose parent is null or unknown starts a path. Of
    each tree the ``branches`` paths with the highest mean score are taken
    (ties: the longer, then the smaller leaf id; a null score is 0).

    ``loss`` lists start and length, in characters of ``text``, of the texts to
    train on: those of role ``assistant``, each in its best path only.

    A null role or text is empty. Rows that repeat a message_id within a tree are
    turns that follow one another; the smallest parent and highest score count.
    Rows without tree or message id, and messages in or below a loop of
    replies, are on no path. An empty table gives no rows. A path is one row,
    so its text has to fit in a task; trees may be of any size.
    """
    paths, nodes = best_paths(messages, branches)
    texts = messages.select("tree_id", F.col("message_id").alias("id"), "role", "text")
    sizes = nodes.groupBy("tree_id").agg(F.count("*").alias("size"))
    large = F.broadcast(stage(sizes.filter(F.col("size") * LARGE_SHARE > nodes.count()).select("tree_id"), "large-trees"))
    # Texts of a large tree are spread by message before its paths are put together.
    turns = path_turns(texts.join(large, "tree_id", "left_anti"), paths.join(large, "tree_id", "left_anti"), "tree_id").unionByName(
        path_turns(texts.join(large, "tree_id"), paths.join(large, "tree_id"), "tree_id", "id")
    )
    tree_type = turns.schema["tree_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written = [template.write(turns.as_py()) for turns in batch["turns"]]
            texts, losses = zip(*written) if written else ((), ())
            loss = pa.array(losses, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["tree_id"], batch["branch"], pa.array(texts, pa.string()), loss], names=["tree_id", "branch", "text", "loss"])

    return turns.mapInArrow(
        run, f"tree_id {tree_type}, branch int, text string, loss array<struct<start:long,length:long>>"
    )
