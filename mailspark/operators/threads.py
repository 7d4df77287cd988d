"""Reply chains: which message answers which, and how quickly people answer.

No header names the message that a reply answers, so it is found by what both
have in common: the subject and the people.  A reply answers the latest
earlier message under the same subject that one of the reply's recipients
sent to the person replying.  Strangers who use one subject are not linked.

Each message is an offer to each of its recipients, and each reply a request
to each of its recipients; both are one row a person.  In the order of
subject, people and time, a request takes the last offer before it.  One
subject between two people can hold much of an archive, so the order is a
global range-partitioned sort rather than a window per group.  The first rows
of a partition may need the last offer of an earlier one; that is one row per
partition, collected on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.functions.addresses import recipients
from mailspark.operators.analytics import message_identity, sender, thread_key
from mailspark.sources import fs

REPLY_PREFIX = r"(?i)^\s*re\s*:"

_PEOPLE = ["thread", "asker", "answerer"]
# At one instant requests come first, so an answer is always later than its question.
_ORDER = [*_PEOPLE, "at", "is_offer"]
_FOUND = "msg string, asker string, parent_at long, parent_path string, parent_message_id string"


def _take_last_offer(carried: dict[int, dict]):
    people = list(_PEOPLE)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = carried.get(TaskContext.get().partitionId())
        before = pd.DataFrame([last] if last else [])
        for batch in batches:
            rows = pd.concat([before, batch], ignore_index=True) if len(before) else batch.reset_index(drop=True)
            offer = np.maximum.accumulate(np.where(rows["is_offer"].astype(bool), np.arange(len(rows)), -1))
            asked = np.flatnonzero(~rows["is_offer"].astype(bool) & (offer >= 0))
            request, answered = rows.iloc[asked], rows.iloc[offer[asked]]
            same = (request[people].to_numpy() == answered[people].to_numpy()).all(axis=1)
            request, answered = request[same], answered[same]
            yield pd.DataFrame(
                {
                    "msg": request["msg"].to_numpy(),
                    "asker": request["asker"].to_numpy(),
                    "parent_at": answered["at"].to_numpy(),
                    "parent_path": answered["path"].to_numpy(),
                    "parent_message_id": answered["message_id"].to_numpy(),
                }
            )
            if len(rows) and offer[-1] >= 0:
                before = rows.iloc[[offer[-1]]]

    return run


def _answered(msgs: DataFrame, partitions: int | None = None) -> DataFrame:
    """``msg`` and ``p``: the message that each one with ``answers`` set answers, if any.

    ``p`` has the parent's ``at, path, message_id, asker``.
    """
    spark = msgs.sparkSession
    person = msgs.where("sender is not null").withColumn("person", F.explode("recipients"))
    same = ["thread", F.unix_micros("sent_at").alias("at"), "msg", "path", "message_id"]
    offers = person.select(F.col("sender").alias("asker"), F.col("person").alias("answerer"), F.lit(True).alias("is_offer"), *same)
    requests = person.where("answers").select(F.col("person").alias("asker"), F.col("sender").alias("answerer"), F.lit(False).alias("is_offer"), *same)

    n = partitions or spark.sparkContext.defaultParallelism
    fs.ensure_checkpoint_dir(spark)
    # Of offers made at one instant, that with the smallest path comes last and is taken.
    order = [*_ORDER, F.desc("path")]
    ordered = offers.unionByName(requests).repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    lasts = (
        ordered.withColumns({"pid": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
        .where("is_offer")
        .groupBy("pid")
        .agg(F.max_by(F.struct(*_ORDER, "msg", "path", "message_id"), "place").alias("last"))
        .collect()
    )
    last_by_pid = {r["pid"]: r["last"].asDict() for r in lasts}
    carried, last = {}, None
    for pid in range(ordered.rdd.getNumPartitions()):
        carried[pid] = last
        last = last_by_pid.get(pid, last)
    found = ordered.mapInPandas(_take_last_offer(carried), _FOUND)
    nearest = F.struct((-F.col("parent_at")).alias("before"), F.col("parent_path").alias("path"), F.col("parent_message_id").alias("message_id"), "asker")
    return found.groupBy("msg").agg(F.min(nearest).alias("p"))


def _placed_messages(dated: DataFrame) -> DataFrame:
    """What links a message to others: ``msg``, its copies' common identity, thread and people."""
    return dated.select(
        message_identity().alias("msg"),
        "sent_at",
        "path",
        "message_id",
        thread_key(F.col("subject")).alias("thread"),
        F.coalesce(F.col("subject").rlike(REPLY_PREFIX), F.lit(False)).alias("is_reply"),
        sender().alias("sender"),
        recipients(F.col("to_addr"), F.col("cc"), F.col("bcc")).alias("recipients"),
    )


def reply_links(dated: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per message with the message it answers, if any.

    Columns ``path, message_id, thread, sender, sent_at, is_reply, parent_path,
    parent_message_id, parent_sender, parent_sent_at``.  ``dated`` holds parsed
    emails with ``sent_at``.  Copies of one message (same Message-ID, or same
    path when it has none) count once, at their earliest sending time.
    Messages without a subject or a sending time cannot be placed and are left
    out; a forwarded message answers nothing.
    """
    msgs = _placed_messages(dated).where(F.col("thread").isNotNull() & F.col("sent_at").isNotNull())
    msgs = msgs.groupBy("msg").agg(F.min(F.struct("sent_at", "path", "message_id", "thread", "is_reply", "sender", "recipients")).alias("m")).select("msg", "m.*")
    msgs = fs.written(msgs.withColumn("answers", F.col("is_reply")), "messages")
    return msgs.join(_answered(msgs, partitions), "msg", "left").select(
        "path",
        "message_id",
        "thread",
        "sender",
        "sent_at",
        "is_reply",
        F.col("p.path").alias("parent_path"),
        F.col("p.message_id").alias("parent_message_id"),
        F.col("p.asker").alias("parent_sender"),
        F.timestamp_micros(-F.col("p.before")).alias("parent_sent_at"),
    )


def follow_to_roots(links: DataFrame) -> DataFrame:
    """``path, parent_path, root_path, depth`` for links from children to their parents.

    Every round a message takes over how far the message it points to has
    come, so chains of any length end in about log2(length) rounds.  Messages
    that have reached their root leave the rounds.
    """
    top = F.col("parent_path").isNull()
    state = links.select("path", "parent_path", F.when(top, F.col("path")).otherwise(F.col("parent_path")).alias("root_path"), F.when(top, 0).otherwise(1).alias("depth"), top.alias("done"))
    state = fs.written(state, "tree-links")
    while state.where("not done").limit(1).count():
        ahead = state.select(F.col("path").alias("root_path"), F.col("root_path").alias("further"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        moved = state.where("not done").join(ahead, "root_path").select("path", "parent_path", F.col("further").alias("root_path"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done"))
        state = fs.written(state.where("done").unionByName(moved), "tree-links")
    return state.drop("done")


def conversation_trees(dated: DataFrame) -> DataFrame:
    """``path, parent_path, root_path, depth, tree_messages``: every message's place in its conversation.

    A message's parent is the latest earlier one under the same subject that
    one of its recipients sent to its sender, of several the one with the
    smallest path; no ``Re:`` is needed.  Copies of one message count once,
    under their smallest path.  A message without sender, time or subject
    stands alone.
    """
    msgs = _placed_messages(dated).groupBy("msg").agg(F.min_by(F.struct("path", "message_id", "thread", "sent_at", "sender", "recipients"), "path").alias("m")).select("msg", "m.*")
    msgs = fs.written(msgs.withColumn("answers", F.lit(True)), "messages")
    links = _answered(msgs.where("thread is not null and sent_at is not null"))
    trees = follow_to_roots(msgs.join(links, "msg", "left").select("path", F.col("p.path").alias("parent_path")))
    sizes = trees.groupBy("root_path").agg(F.count(F.lit(1)).alias("tree_messages"))
    return trees.join(sizes, "root_path").select("path", "parent_path", "root_path", "depth", "tree_messages")


def reply_times(links: DataFrame) -> DataFrame:
    """``sender, answers, median_hours``: how quickly each person answers others' mail."""
    answers = links.where("parent_path is not null and sender <> parent_sender")
    hours = (F.unix_micros("sent_at") - F.unix_micros("parent_sent_at")) / 3_600_000_000
    return answers.groupBy("sender").agg(F.count(F.lit(1)).alias("answers"), F.percentile(hours, F.lit(0.5)).alias("median_hours"))
