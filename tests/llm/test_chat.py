"""Formatted conversations read back exactly, whatever their texts say."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from kernelhouse.llm import chat


def test_round_trip(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    # Made-up turns that try to break out of the template.
    bits = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|", "<\\\\|im_end|>", "<", "|", "<|endoftext|>", "\n", " ", "é😀", "x", "\x00"]
    rows = []
    for conv in [None, -1, 5, 6, 7]:
        for turn in range(150 if conv == 5 else 5):
            text = rng.choice([None, "", "".join(rng.choices(bits, k=rng.randrange(12)))])
            rows.append((conv, turn, rng.choice(["user", "assistant", None, "sys\n<|im_sep|>"]), text, turn))
    rows.append((8, 0, "assistant", "long " * 50_000, 0))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int").repartition(7)
    formatted = chat.format_conversations(df, file)
    got = {r.conv_id: r for r in chat.read_back(formatted, file).collect()}
    expected = defaultdict(list)
    for conv, _, role, text, _ in rows:
        expected[conv].append((role or "", text or ""))
    assert got.keys() == expected.keys()
    for conv, turns in expected.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    tokenizer = Tokenizer.from_file(file)
    for r in formatted.where("conv_id = 6").collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert (ids == tokenizer.get_vocab_size()).sum() == r.n_turns == r.formatted.count(chat.START)
    assert chat.read_back(chat.format_conversations(df.where("false"), file), file).count() == 0


def test_a_shifted_mask_is_seen(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up turns.
    df = spark.createDataFrame([(1, 0, "user", "one two three"), (1, 1, "assistant", "four five six")], "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(df, file)
    row = formatted.first().asDict()
    row["loss_mask"] = bytes(row["loss_mask"][1:]) + b"\0"
    shifted = spark.createDataFrame([tuple(row.values())], formatted.schema)
    right, wrong = (chat.read_back(d, file).first() for d in (formatted, shifted))
    assert right.turns_sha256 == wrong.turns_sha256 and right.loss_sha256 != wrong.loss_sha256
