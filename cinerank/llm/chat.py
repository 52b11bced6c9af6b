"""Chat transcripts as training text that reads back exactly.

A turn is written as ``<|turn|>role``, a line break, its text and ``<|end|>``.
Every written turn is parsed again by the grammar below.  If the parser
rejects it, or recovers anything but the source, the text's control strings
are escaped, so that what is kept always reads back identically.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.batches import slices
from cinerank.session import materialize

TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)
#: Strings that steer this format or other common ones; a text may hold them only escaped.
_REST = r"\|turn\|>|\|end\|>|\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\]"
CONTROL = re.compile(rf"[<\[](?:{_REST})")
#: The same with any number of backslashes after the first character.
ESCAPABLE = re.compile(rf"([<\[])(\\*)(?={_REST})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_REST})")


def escape(text: str) -> str:
    """Put a backslash into every control string, also into escaped ones."""
    return ESCAPABLE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns; ValueError if they don't follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if found is None or CONTROL.search(found[1]) or CONTROL.search(found[2]):
            raise ValueError(f"no turn at character {at}")
        role = json.loads(f'"{found[1]}"') if "\\" in found[1] else found[1]
        turns.append((role, unescape(found[2])))
        at = found.end()
    return turns


def write_role(role: str) -> str:
    """A role name on one line; unusual ones are written like JSON strings."""
    if role.isidentifier() or not role:
        return role
    return json.dumps(role)[1:-1].replace("<", r"\u003c").replace("[", r"\u005b")


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text starts and ends in it.

    The text is written as it is if it reads back identically, else escaped.
    """
    head = f"<|turn|>{write_role(role)}\n"
    for written in (text, escape(text)):
        formatted = f"{head}{written}<|end|>\n"
        try:
            if parse(formatted) == [(role, text)]:
                return formatted, len(head), len(head) + len(written)
        except ValueError:
            continue
    raise ValueError(f"a turn of {role!r} does not read back")


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Each turn as training text: conv_id, place, formatted, loss_start, loss_end.

    A conversation's training text is its ``formatted`` pieces in order of
    ``place`` and ``formatted``.  The loss applies to characters loss_start to
    loss_end of a piece: the texts of the assistant, else nothing.  Null roles
    and texts count as empty, null turns come first, repeated rows are kept,
    and rows without a conversation id form one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            roles, texts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            pieces = [render(role, text) for role, text in zip(roles, texts)]
            spans = [(start, end) if role == "assistant" else (0, 0)
                     for role, (_, start, end) in zip(roles, pieces)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([p[0] for p in pieces], pa.string()),
                 pa.array([s[0] for s in spans], pa.int64()), pa.array([s[1] for s in spans], pa.int64())],
                ["conv_id", "place", "formatted", "loss_start", "loss_end"])

    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("place"),
                        F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(
        run, "conv_id bigint, place bigint, formatted string, loss_start bigint, loss_end bigint")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the conversations that formatted pieces hold.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text and line
    break per turn), loss_chars and loss_sha256 (the texts under the loss, one
    after the other) and formatted_chars.  Turns pass through one at a time, so
    a conversation may be of any length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in slices(batches):
            done = []
            for conv, text, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current[0] != conv:
                    if current:
                        done.append(current)
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                learned = unescape(text[start:end])
                current[3] += len(learned)
                current[4].update(learned.encode("utf-8", "surrogatepass"))
                current[5] += len(text)
            if done:
                yield as_batch(done)
        if current:
            yield as_batch([current])

    def as_batch(done: list) -> pa.RecordBatch:
        columns = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in column] for column in zip(*done)]
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(
                columns, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end")
            .mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                             "loss_sha256 string, formatted_chars bigint"))


def chat_roundtrip(turns: DataFrame) -> DataFrame:
    """Write conversations as training text to the shared folder and digest what it holds."""
    return read_back(materialize(format_turns(turns), "chat_text"))
