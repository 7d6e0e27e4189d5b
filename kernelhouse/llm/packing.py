"""Packing of tokenized documents into training sequences of fixed length with bounded-space best fit.

Each task keeps a fixed number of open windows.  A document's last, partly filled stretch goes to the open window
it fits best; when it fits none, the fullest window is closed and a new one opened.  What is open at the end of
a task is merged with other tasks' remainders, cutting documents at sequence ends, so hardly any padding is left.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kernelhouse.llm.common import as_bytes, materialize

OPEN_WINDOWS = 16
MERGE_TASKS = 8          # remainders of so many tasks are merged in one
CACHED_WORDS = 400_000   # word encodings kept by a task
_CLOSING = b".,;:!?|$%&*#"  # signs after a word's last letter, encoded apart from it
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
_SCHEMA = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                               "offset")] + [("ids", pa.binary())])


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes, encoding each distinct word once.

    Valid for tokenizers that ignore case and white space, never join text across it, cut letters from punctuation
    and mark word ends with ``</w>``.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words that consist of letters many at a time, all others by themselves."""
        letters, others = [], []
        for word in words:
            (letters if word.isalpha() or word.decode().isalpha() else others).append(word)
        for at in range(0, len(letters), 1000):
            part = letters[at:at + 1000]
            ids = self._ids([b" ".join(part).decode()])[0]
            cuts = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(cuts) != len(part):  # lower case turned a letter into several signs
                others += part
                continue
            raw = ids.tobytes()
            self.known.update(zip(part, [raw[a:b] for a, b in zip([0, *cuts], cuts)]))
        self.known.update((word, ids.tobytes()) for word, ids in zip(others, self._ids([w.decode() for w in others])))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        out = []
        for at in range(0, len(texts), 256):
            # Special tokens in a text count only as they are written, so such texts keep their case.
            split = [(text if b"<|" in text else text.lower()).split() for text in (t or b"" for t in texts[at:at + 256])]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            known = self.known
            # Unlike a subtraction of keys, this looks at the new words only, not at all known ones.
            new = set().union(*split).difference(known)
            closed = [(word, core, word[len(core):]) for word in new
                      if (core := word.rstrip(_CLOSING)) != word and core[-1:].isalnum()]
            new.difference_update([word for word, _, _ in closed])
            new.update([core for _, core, _ in closed], [rest for _, _, rest in closed])
            self._learn(list(new.difference(known)))
            known.update([(word, known[core] + known[rest]) for word, core, rest in closed])
            out += [b"".join(map(known.__getitem__, words)) for words in split]
        return out


def _batch(rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 8, _SCHEMA)],
                                      schema=_SCHEMA)


def _windows(definition, end_id: int, size: int, open_windows: int):
    def run(batches):
        encoder = WordEncoder(definition.value)
        number = TaskContext.get().partitionId() << 32
        end = np.array([end_id], "<u4").tobytes()
        windows, rows = [], []  # a window: [tokens, pieces]

        def close(window, whole=True):
            nonlocal number
            offset = 0
            for doc, start, ids, total in window[1]:
                n = len(ids) // 4
                rows.append((doc, start, n, zlib.crc32(ids), total, number, offset, None if whole else ids))
                offset += n
            number += 1

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(as_bytes(batch.column("text")))):
                ids += end
                total = len(ids) // 4
                full = total - total % size
                for start in range(0, full, size):
                    close([size, [(doc, start, ids[4 * start:4 * (start + size)], total)]])
                left = total - full
                if not left:
                    continue
                fitting = [w for w in windows if w[0] + left <= size]
                if fitting:
                    window = max(fitting, key=lambda w: w[0])
                else:
                    if len(windows) == open_windows:
                        fullest = max(windows, key=lambda w: w[0])
                        windows.remove(fullest)
                        close(fullest)
                    window = [0, []]
                    windows.append(window)
                window[0] += left
                window[1].append((doc, full, ids[4 * full:], total))
                if window[0] == size:
                    windows.remove(window)
                    close(window)
            yield _batch(rows)
            rows.clear()
        for window in windows:
            close(window, whole=False)
        yield _batch(rows)
    return run


def _merge(size: int):
    """Lay remainders end to end and cut them at every ``size`` tokens."""
    def run(batches):
        sequence, offset = (1 << 62) + (TaskContext.get().partitionId() << 32), 0
        for batch in batches:
            rows = []
            columns = (batch.column(n).to_pylist() for n in ("doc_id", "start", "doc_tokens", "ids"))
            for doc, start, total, ids in zip(*columns):
                while ids:
                    part = ids[:4 * (size - offset)]
                    n = len(part) // 4
                    rows.append((doc, start, n, zlib.crc32(part), total, sequence, offset, None))
                    ids, start, offset = ids[4 * n:], start + n, offset + n
                    if offset == size:
                        sequence, offset = sequence + 1, 0
            yield _batch(rows)
    return run


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 4096,
         open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of all documents' token ids, each placed in a sequence of at most ``size`` tokens.

    A document is the ids of its whole text followed by ``end_id``; a null or empty text is that id alone, and
    repeated rows are packed as often as they occur.  Returns one row per piece: ``doc_id``, ``start`` (the document's
    ids before the piece), ``length``, ``ids_crc32`` of the ids as little-endian 32-bit numbers, ``doc_tokens``,
    ``sequence_id`` and ``offset`` there, gapless from 0.  ``tokenizer_file`` is read once, by the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    placed = materialize(docs.select(F.col("doc_id").cast("long"), "text")
                         .mapInArrow(_windows(definition, end_id, size, open_windows), PIECES + ", ids binary"))
    task = F.shiftright("sequence_id", 32)
    rest = placed.where("ids IS NOT NULL")
    tasks = rest.agg(F.count_distinct(task)).first()[0]
    merged = (rest.repartition(-(-tasks // MERGE_TASKS) or 1, task).sortWithinPartitions("sequence_id", "offset")
              .mapInArrow(_merge(size), PIECES + ", ids binary"))
    return placed.where("ids IS NULL").union(merged).drop("ids")
