"""Training examples from conversations: one for every assistant turn, after all turns before it."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# What common chat templates use as control strings: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(re.escape(OPEN) + r"(.*?)\n(.*?)" + re.escape(CLOSE), re.DOTALL)

_FLUSH_CHARS = 4 << 20
EXAMPLES = "conv_id long, n_turns int, text string, loss_start int, loss_end int"


def escape(text: str) -> str:
    """Put a backslash into control strings, and one more into those that have some already."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _role(role: str | None) -> str:
    return escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    held = 0

    def batch() -> pa.RecordBatch:
        types = (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                          names=["conv_id", "n_turns", "text", "loss_start", "loss_end"])

    conv, turns, text, done = None, 0, "", True
    for rows in batches:
        for conv_id, role, said in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != conv:
                if not done:
                    out.append((conv, turns, text, len(text), len(text)))
                conv, turns, text = conv_id, 0, ""
            text += f"{OPEN}{_role(role)}\n"
            start, turns = len(text), turns + 1
            text += escape(said or "")
            end = len(text)
            text += CLOSE
            done = role == TRAINED_ROLE
            if done:
                out.append((conv, turns, text, start, end))
                held += len(text)
            if held > _FLUSH_CHARS:
                yield batch()
                out, held = [], 0
    if not done:
        out.append((conv, turns, text, len(text), len(text)))
    if out:
        yield batch()


def training_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations (conv_id, turn, role, text) into one example per assistant turn.

    An example's text is the conversation up to and including that turn, each turn as
    ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Only characters from loss_start to
    loss_end (the reply) are to be trained on. Control strings inside texts are escaped, see `escape`.
    A conversation that ends with another role, or has no reply, gets a last row without trainable
    text, so that all turns are in the output. n_turns is the number of turns in the text.

    Turns are ordered by turn (null first), then role and text; null roles and texts are empty; rows
    without a conv_id are left out. The examples of a conversation follow each other in one
    partition, in order. Memory is bounded by the longest conversation, not by its examples.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").where("conv_id is not null")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_expand, EXAMPLES)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted example."""
    return [(_plain_role(r), unescape(t)) for r, t in _TURN.findall(text)]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, whole, chars, learned, loss = None, "", 0, 0, hashlib.sha256()
    out: list[tuple] = []

    def close() -> None:
        turns = read_turns(whole)
        told = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        out.append((conv, len(turns), told, learned, loss.hexdigest(), chars))

    def batch() -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                          names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    for rows in batches:
        for conv_id, text, start, end in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "text", "loss_start", "loss_end"))):
            if conv_id != conv:
                if conv is not None:
                    close()
                conv, chars, learned, loss = conv_id, 0, 0, hashlib.sha256()
            reply = unescape(text[start:end])
            loss.update(reply.encode())
            whole, chars, learned = text, chars + len(text), learned + len(reply)
        if out:
            yield batch()
            out = []
    if conv is not None:
        close()
        yield batch()


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read the output of `training_examples` back: per conversation, digests of its turns and trained text.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break per turn),
    loss_chars and loss_sha256 (of all text to be trained on, in order), formatted_chars (of all
    examples). Takes the examples as they come, without another shuffle.
    """
    return examples.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
