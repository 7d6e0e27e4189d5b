"""Packed pieces put back together give each document's own token ids."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from kernelhouse.llm import packing


def test_pieces_restore_documents(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rng = random.Random(2)
    # Made-up texts with special tokens, odd white space and combining marks.
    odd = ["It's", "DON'T", "é", "éx", "́y", "a b", "\x1f", "x<|endoftext|>y", "12345", "?!…", "İΣ", "日本", "Word,", "word.", "WORD!?", "x-,", "\"é.", "<|ENDOFTEXT|>,", "ǅ", "K", "ﬁn", "1."]
    texts = [None, "", " \t", "one"] + [rng.choice([" ", "\n", "\x0b"]).join(rng.choices(odd, k=k)) for k in
                                       [rng.randrange(1, 90) for _ in range(120)] + [900]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    size = 64
    rows = packing.pack(docs.repartition(9), file, 2, size).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for r in sorted(by_doc[doc], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            part = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(part)
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= size
    tokens = sum(r.length for r in rows)
    assert len(by_sequence) * size < 1.12 * tokens
    assert packing.pack(docs.where("false"), file, 2, size).count() == 0


def test_repeated_rows_are_packed_each_time(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "a b")] * 3 + [(None, "c")], "doc_id long, text string")
    assert sum(r.length for r in packing.pack(docs, file, 2).collect()) == 11
