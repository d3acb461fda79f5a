"""Formats conversations for training so that they can be read back exactly.

Each turn is rendered by a template and parsed again with the template's own
grammar. Where the parse differs from the source, because a text holds
something that reads as a control string, that content is escaped and the turn
parsed again. So a text can never open or close a turn, and nothing is lost.

A formatted conversation is its turns' pieces one after another. It stays one
row per turn, so its length is bounded by nothing but the disk.

Defined results: null texts and roles count as empty; turns of one number are
ordered by role, then text; repeated rows are repeated turns; any role name
works; a null conv_id is a conversation of its own.
"""

from __future__ import annotations

import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER, USER_END = "[INST] ", " [/INST]"
ANSWER, ANSWER_END = " ", " </s>"
OTHER, OTHER_END = "[ROLE] ", " [/ROLE]"

_CONTROL = r"(?:/?INST\]|/?ROLE\]|/?s>)"
_TO_ESCAPE = re.compile(rf"([\[<])(?=\\*{_CONTROL})")
_ESCAPED = re.compile(rf"([\[<])\\(?=\\*{_CONTROL})")


def escape(text: str) -> str:
    r"""Put one more backslash inside each control string: ``[INST]`` becomes
    ``[\INST]``, which becomes ``[\\INST]``."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of formatted text. Raises ValueError if it does
    not follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        for start, end in ((USER, USER_END), (OTHER, OTHER_END), (ANSWER, ANSWER_END)):
            if formatted.startswith(start, at):
                break
        else:
            raise ValueError(f"no turn starts at {at}")
        stop = formatted.find(end, at + len(start))
        if stop < 0:
            raise ValueError(f"the turn at {at} does not end")
        text = unescape(formatted[at + len(start):stop])
        if start == OTHER:
            name, _, text = text.partition("\n")
            turns.append((json.loads(name), text))
        else:
            turns.append(("user" if start == USER else "assistant", text))
        at = stop + len(end)
    return turns


def render(role: str, text: str) -> str:
    """One turn's piece, which parses back to exactly this role and text."""
    if role == "user":
        before, body, after = USER, text, USER_END
    elif role == "assistant":
        before, body, after = ANSWER, text, ANSWER_END
    else:
        before, body, after = OTHER, f"{json.dumps(role)}\n{text}", OTHER_END
    for candidate in (body, escape(body)):
        piece = before + candidate + after
        try:
            if parse(piece) == [(role, text)]:
                return piece
        except ValueError:
            pass
    raise ValueError(f"a turn of role {role!r} can't be read back")


_PIECES = ["conv_id", "turn", "role", "text", "piece", "loss_start", "loss_end"]


def _render_rows(batches):
    for batch in batches:
        pieces, starts, ends = [], [], []
        for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
            piece = render(role, text)
            pieces.append(piece)
            learned = role == "assistant"
            starts.append(len(ANSWER) if learned else 0)
            ends.append(len(piece) - len(ANSWER_END) if learned else 0)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.string()), pa.array(starts, pa.int64()),
                                          pa.array(ends, pa.int64())], _PIECES)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per turn with its ``piece`` of the formatted conversation and
    the part of it, from loss_start to loss_end, that a model learns to write:
    the assistant's text. Pieces follow in order of turn, role and text."""
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), empty("role"), empty("text"))
    return rows.mapInArrow(_render_rows, "conv_id long, turn long, role string, text string, piece string, "
                                         "loss_start long, loss_end long")


class _Digest:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss, self.size = conv_id, 0, 0, 0
        self.turns_sha, self.loss_sha = hashlib.sha256(), hashlib.sha256()

    def add(self, piece: str, start: int, end: int) -> None:
        for role, text in parse(piece):
            self.turns += 1
            self.turns_sha.update(f"{role}\n{text}\n".encode())
        learned = unescape(piece[start:end])
        self.loss += len(learned)
        self.loss_sha.update(learned.encode())
        self.size += len(piece)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.turns_sha.hexdigest(),
                "loss_chars": self.loss, "loss_sha256": self.loss_sha.hexdigest(), "formatted_chars": self.size}


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest_rows(batches):
    """Reads sorted pieces as a stream and holds one conversation's sums."""
    now = None
    for batch in batches:
        done = []
        for conv, piece, start, end in zip(*(batch.column(c).to_pylist()
                                             for c in ("conv_id", "piece", "loss_start", "loss_end"))):
            if now is None or now.conv_id != conv:
                if now is not None:
                    done.append(now.row())
                now = _Digest(conv)
            now.add(piece, start, end)
        yield pa.RecordBatch.from_pylist(done, _DIGEST)
    if now is not None:
        yield pa.RecordBatch.from_pylist([now.row()], _DIGEST)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back: per conversation the number and a
    digest of its turns, the length and a digest of the text to learn, and the
    formatted length. A digest needs its turns in order, so one conversation's
    turns pass through one task, as a stream."""
    order = ["conv_id", "turn", "role", "text"]
    return (formatted.repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "piece", "loss_start", "loss_end")
            .mapInArrow(_digest_rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long"))


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads them back."""
    return digest_conversations(format_conversations(conversations))
