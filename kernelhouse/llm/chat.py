"""Chat formatting at token level.

Roles and texts are encoded by themselves and joined with reserved ids, so nothing a text says can become a control
token.  The same holds for the rendered text: a backslash goes into every ``<|`` of the content and is taken out when
the conversation is read back.  The loss mask is the running sum of marks set where a trained text starts and ends.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
PART_TURNS = 64  # turns in one output row; longer conversations go on in further rows
_OPEN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
PARTS = "conv_id long, part int, n_turns long, ids binary, loss_mask binary, formatted string"


def escape(text: str) -> str:
    """Content with every possible opening of a control string broken by one more backslash."""
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # special tokens spelled out in a text are ordinary text
    return tokenizer


def _encode(definition):
    """Encode every turn's role and text where the rows lie, before any conversation is gathered."""
    def run(batches):
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            columns = [batch.column("conv_id"), batch.column("turn")]
            for name in ("role", "text"):
                texts = [escape(t or "") for t in batch.column(name).to_pylist()]
                ids = [np.array(e.ids, "<u4").tobytes()
                       for at in range(0, len(texts), 256) for e in tokenizer.encode_batch_fast(texts[at:at + 256], add_special_tokens=False)]
                columns += [pa.array(texts, pa.string()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "role_ids", "text", "text_ids"])
    return run


def _assemble(reserved: int):
    """Join the encoded turns of each conversation, which arrive in order."""
    start, middle, end = (np.array([reserved + i], "<u4") for i in range(3))

    def part(conv, number, turns):
        pieces, marks, length = [], [], 0
        for role, role_ids, _, text_ids in turns:
            role_ids, text_ids = np.frombuffer(role_ids, "<u4"), np.frombuffer(text_ids, "<u4")
            pieces += [start, role_ids, middle, text_ids, end]
            opening = length + len(role_ids) + 2
            length = opening + len(text_ids) + 1
            if role == TRAINED_ROLE:
                marks.append((opening, length - 1))
        steps = np.zeros(length + 1, np.int8)
        for opening, closing in marks:
            steps[opening] += 1
            steps[closing] -= 1
        mask = np.cumsum(steps[:-1], dtype=np.int8)
        formatted = "".join(f"{START}{role}{MIDDLE}{text}{END}" for role, _, text, _ in turns)
        return conv, number, len(turns), np.concatenate(pieces).tobytes(), mask.tobytes(), formatted

    def run(batches):
        current, number, turns, begun = None, 0, [], False
        for batch in batches:
            rows = []
            columns = (batch.column(n).to_pylist() for n in ("conv_id", "role", "role_ids", "text", "text_ids"))
            for conv, *turn in zip(*columns):
                if turns and (conv != current or len(turns) == PART_TURNS):
                    rows.append(part(current, number, turns))
                    turns, number = [], number + 1
                if conv != current or not begun:
                    current, number, begun = conv, 0, True
                turns.append(turn)
            yield _parts(rows)
        yield _parts([part(current, number, turns)] if turns else [])
    return run


def _parts(rows) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                                      ["conv_id", "part", "n_turns", "ids", "loss_mask", "formatted"])


def _load(conversations: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    return conversations.sparkSession.sparkContext.broadcast(definition), Tokenizer.from_str(definition).get_vocab_size()


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Training rows of all conversations: token ids, loss mask (1 on the assistant's texts) and rendered text.

    ``conversations`` has a row per turn: ``conv_id, turn, role, text``; null roles and texts are empty, and turns with
    the same number follow each other by role and text.  ``ids`` are little-endian 32-bit numbers; the three ids after
    the tokenizer's own mark a turn's start, its text and its end.  A conversation of more than ``PART_TURNS`` turns
    goes on in further rows, numbered by ``part``.  Rows of one conversation stay in one task, in order.
    """
    definition, reserved = _load(conversations, tokenizer_file)
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInArrow(
        _encode(definition), "conv_id long, turn long, role string, role_ids binary, text string, text_ids binary")
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_assemble(reserved), PARTS))


def read_back(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Figures of each conversation decoded from ``format_conversations``' ids and masks alone.

    Returns ``conv_id, n_turns``, ``turns_sha256`` over each turn's role, newline, text, newline, ``loss_chars`` and
    ``loss_sha256`` over the text under the mask, and ``formatted_chars``.  ``formatted`` must come straight from
    ``format_conversations``, whose rows are in order.
    """
    definition, reserved = _load(formatted, tokenizer_file)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches):
        tokenizer = _tokenizer(definition.value)
        state, rows = None, []

        def finish():
            if state:
                conv, turns, digest, chars, loss, length = state
                rows.append((conv, turns, digest.hexdigest(), chars, loss.hexdigest(), length))

        for batch in batches:
            columns = (batch.column(n).to_pylist() for n in ("conv_id", "part", "ids", "loss_mask", "formatted"))
            for conv, part, ids, mask, text in zip(*columns):
                if part == 0:
                    finish()
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.int8)
                cuts = np.flatnonzero(ids >= reserved)
                segments = [(a + 1, b) for a, b in zip(cuts.tolist(), cuts[1:].tolist()) if ids[a] != reserved + 2]
                # What is trained on is decoded from the ids under the mask, wherever they stand.
                edges = np.flatnonzero(np.diff(np.concatenate(([0], mask, [0])))).tolist()
                trained = list(zip(edges[::2], edges[1::2]))
                spans = list(dict.fromkeys(segments + trained))
                said = dict(zip(spans, map(unescape, tokenizer.decode_batch([ids[a:b].tolist() for a, b in spans], skip_special_tokens=False))))
                for role, content in zip(segments[::2], segments[1::2]):
                    state[1] += 1
                    state[2].update(f"{said[role]}\n{said[content]}\n".encode())
                for content in map(said.__getitem__, trained):
                    state[3] += len(content)
                    state[4].update(content.encode())
                state[5] += len(text)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)
            rows.clear()
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
