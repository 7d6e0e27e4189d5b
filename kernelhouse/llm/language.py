"""Language identification by prediction by partial matching over bytes.

For each language, trees of byte contexts hold how often each next byte followed.  A byte is coded in its longest
known context; a byte new to a context costs that context's escape and is tried one byte shorter.  The language
whose frozen statistics give a text the shortest code is predicted.  Contexts end at the start of a word, so each
distinct word's code lengths are computed once per task and a text's length is their exact sum.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelhouse.llm.common import as_bytes, uniform

SAMPLE_DOCS = 400        # documents learned from per language, about
ORDER = 3                # bytes of the longest context
CACHED_WORDS = 400_000   # words whose code lengths a task keeps


def _contexts(words: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Per order, each byte with its context as a number; and where each word starts.

    A word is coded after a space and followed by one.  Contexts that would reach before that space are cut there.
    """
    flat = np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    start = np.cumsum(size) - size
    place = np.arange(len(flat)) - np.repeat(start, size)
    keys = []
    for order in range(ORDER + 1):
        key = flat + np.uint64(1 << 8 * (order + 1))
        for back in range(1, order + 1):
            shifted = np.concatenate((np.zeros(back, np.uint64), flat[:-back]))
            key = key + (np.where(place >= back, shifted, 0) << np.uint64(8 * back))
        keys.append(key[place > 0])
    return keys, start - np.arange(len(start))


class ContextTrees:
    """Frozen byte statistics of several languages, as one table per order shared by all."""

    def __init__(self, samples: dict[str, list[bytes]]):
        """``samples`` maps each language to its texts."""
        self.languages = sorted(samples)
        counted = []
        for language in self.languages:
            words = [w for text in samples[language] for w in normal(text)]
            counted.append([np.unique(k, return_counts=True) for k in _contexts(words or [b""])[0]])
        self.keys, self.bits, self.parents, self.escapes = [], [], [], []
        for order in range(ORDER + 1):
            keys = np.unique(np.concatenate([c[order][0] for c in counted]))
            parents = np.unique(keys >> np.uint64(8))
            of = np.searchsorted(parents, keys >> np.uint64(8))
            count = np.zeros((len(keys), len(counted)))
            for i, c in enumerate(counted):
                count[np.searchsorted(keys, c[order][0]), i] = c[order][1]
            total, kinds = np.zeros((2, len(parents), len(counted)))
            np.add.at(total, of, count)
            np.add.at(kinds, of, count > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                self.bits.append(np.log2(total + kinds)[of] - np.log2(count))
                # A context a language never saw costs nothing to leave.
                self.escapes.append(np.where(kinds > 0, np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(kinds, 1)), 0))
            self.keys.append(keys)
            self.parents.append(parents)

    def code_lengths(self, words: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each word."""
        keys, start = _contexts(words)
        bits = np.full((len(keys[0]), len(self.languages)), 8.0)
        for order, key in enumerate(keys):
            at = np.minimum(np.searchsorted(self.keys[order], key), len(self.keys[order]) - 1)
            parent = key >> np.uint64(8)
            up = np.minimum(np.searchsorted(self.parents[order], parent), len(self.parents[order]) - 1)
            escape = np.where((self.parents[order][up] == parent)[:, None], self.escapes[order][up], 0)
            coded = np.where((self.keys[order][at] == key)[:, None], self.bits[order][at], np.inf)
            bits = np.where(np.isfinite(coded), coded, escape + bits)
        return np.add.reduceat(bits, start, axis=0)


def normal(text: bytes) -> list[bytes]:
    """A text's words in lower case."""
    return text.decode().lower().encode().split()


def learn_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ContextTrees | None:
    """Fit on about ``sample_docs`` documents per language, drawn by hash; rows with nulls are ignored.

    Every language in ``lang`` gets its trees.  Returns None if no row has one.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_docs / n))])
    drawn = uniform("doc_id") < F.element_at(share, F.col("lang"))
    samples: dict[str, list[bytes]] = {lang: [] for lang in counts}
    for row in known.where(drawn).select("lang", "text").collect():
        samples[row.lang].append(row.text.encode())
    return ContextTrees(samples)


def identify_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the predicted language's probability among the learned ones.

    Whole texts are coded.  A null text, one without any letter, and any text when nothing was learned are ``und``
    with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        trees = shared.value
        place, costs, used = {}, np.empty((0, 0)), 0
        for batch in batches:
            langs, scores = [], []
            texts = as_bytes(batch.column("text"))
            for at in range(0, len(texts), 256):
                some = [t if t is not None and trees and any(map(str.isalpha, t.decode())) else None for t in texts[at:at + 256]]
                split = [normal(t) if t else [] for t in some]
                if used > CACHED_WORDS or not used:
                    place, costs, used = {}, np.empty((0, len(trees.languages) if trees else 0)), 0
                new = list({w for words in split for w in words} - place.keys())
                if new:
                    place.update(zip(new, range(used, used + len(new))))
                    used += len(new)
                    if used > len(costs):
                        costs = np.concatenate((costs[:used - len(new)], np.empty((used, costs.shape[1]))))
                    costs[used - len(new):used] = trees.code_lengths(new)
                for words in split:
                    if not words:
                        langs.append("und")
                        scores.append(0.0)
                        continue
                    bits = costs[np.fromiter(map(place.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(bits.argmin())
                    langs.append(trees.languages[best])
                    scores.append(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
