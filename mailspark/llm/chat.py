"""Conversations rebuilt from event logs and rendered as training text.

A log holds one row per event: a piece of streamed text, an edit, or the start
of a regenerated answer.  The events of a message fold into its final text.
Messages then render as marked turns, and the text of the assistant's turns is
what a model learns from.  A conversation's training text is its turns in
order; they are kept as rows, so that a conversation may be of any length.

A turn is ``<turn>role``, a line end, the text and ``</turn>`` with a line
end.  Inside roles and texts a backslash is put before every backslash and
every marker, so nothing a user types can open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>"
ASSISTANT = "assistant"
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

_TURN = re.compile(r"<turn>((?:[^\\\n]|\\.)*)\n((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


def final_messages(events: DataFrame) -> DataFrame:
    """Fold ``conv_id, message_id, seq, kind, role, text`` into one row per message.

    A ``delta`` adds its text; an ``edit`` or ``regenerate`` event drops what
    came before and starts with its own text.  Events apply in order of
    ``seq``, nulls first, ties by kind and text.  A message stands where its
    first event does and keeps the role of that event.  Null text is empty; an
    unknown kind counts as ``delta``.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"), F.coalesce("text", F.lit("")).alias("text"), "role")
    grouped = events.groupBy("conv_id", "message_id").agg(F.sort_array(F.collect_list(event)).alias("log"))
    restarts = F.transform("log", lambda e, i: F.when(e["kind"].isin(EDIT, REGENERATE), i).otherwise(0))
    live = F.slice("log", F.array_max(restarts) + 1, F.size("log"))
    return grouped.select(
        "conv_id", "message_id", F.col("log")[0]["seq"].alias("seq"), F.col("log")[0]["role"].alias("role"), F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text")
    )


def _escaped(text: Column) -> Column:
    for plain, marked in (("\\", "\\\\"), (OPEN, "\\" + OPEN), (CLOSE, "\\" + CLOSE)):
        text = F.replace(text, F.lit(plain), F.lit(marked))
    return text


def render_turns(messages: DataFrame) -> DataFrame:
    """``conv_id, seq, message_id, turn``: the marked text of each message."""
    role = F.replace(_escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(" "))
    return messages.select("conv_id", "seq", "message_id", F.concat(F.lit(OPEN), role, F.lit("\n"), _escaped(F.coalesce("text", F.lit(""))), F.lit(CLOSE + "\n")).alias("turn"))


def read_turn(turn: str) -> tuple[str, str]:
    """The role and text of a rendered turn."""
    match = _TURN.fullmatch(turn)
    if not match:
        raise ValueError("not a rendered turn")
    role, text = (_ESCAPED.sub(r"\1", part) for part in match.groups())
    return role, text


def loss_text(turn: str) -> str:
    """The part of a turn under the loss mask, unescaped: all of an assistant's text, else nothing."""
    role, text = read_turn(turn)
    return text if role == ASSISTANT else ""


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each conversation's rendered turns hold, read back from them.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  Turns go through in order of ``seq``, nulls first, and
    only running digests are held, however long a conversation is.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None

        def done() -> pd.DataFrame:
            n, all_text, chars, loss, length = state
            return pd.DataFrame([(conv, n, all_text.hexdigest(), chars, loss.hexdigest(), length)], columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            out = []
            for conv_id, turn in zip(batch["conv_id"].tolist(), batch["turn"]):
                if state is None or conv_id != conv:
                    if state:
                        out.append(done())
                    conv, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(turn)
                learnt = loss_text(turn)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(turn)
            if out:
                yield pd.concat(out)
        if state:
            yield done()

    ordered = turns.where("conv_id is not null").select("conv_id", "seq", "message_id", "turn").repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message_id")
    return ordered.select("conv_id", "turn").mapInPandas(rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Rendered turns of a table ``conv_id, turn, role, text`` with one row per turn.

    Every row is an event of a message of its own, also where a turn is
    repeated; repeats come in order of role and text.
    """
    key = F.struct("role", "text")
    one = conversations.groupBy("conv_id", F.col("turn").alias("seq"), "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    events = one.select("conv_id", "seq", "role", "text", F.lit(DELTA).alias("kind"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return render_turns(final_messages(events.withColumn("message_id", F.struct("seq", key, "copy"))))
