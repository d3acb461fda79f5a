"""Finds benchmark items that leaked into training texts.

The items form a BM25 index: per word, the items that hold it and what it is
worth there, as a share of the item's whole score. Every passage of every
text is a query. Items lie in blocks, and each word knows its highest worth
per block, so a passage skips all blocks in which even those highest worths
stay under the threshold. Items that score enough are then compared by their
word shingles, question and answer apart: a text holds an item if it holds its
question, whatever became of the answer, or most of both together. A question
under ``QUESTION`` words is too common to count without its answer.

Defined results: null and empty texts or items match nothing; repeated
documents are each searched; of items with equal text each is reported, of
items repeated with their id one; items shorter than a shingle are compared as
one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.llm.tables import RunTables
from brisa.llm.words import SHINGLE, sequence_hashes, texts_of, word_hashes

#: BM25's usual constants, and the share of an item's score that makes it a candidate.
K1, B, SCORE = 1.2, 0.75, 0.6
#: Share of an item's five-word shingles that a leak holds.
OVERLAP = 0.8
#: Words from which a question is a leak without its answer.
QUESTION = 8
#: Words per part of an item, and per half of a passage: a part lies whole in one passage.
PART = 64
BLOCKS = 64
#: Characters of items per index. Larger benchmarks are searched index after
#: index, so that one at a time is in memory.
INDEX_CHARS = 16_000_000


@dataclass
class ItemIndex:
    """Items in compressed postings; parts of an item are scored on their own."""

    ids: list[int]
    whole: list[np.ndarray]   # item -> word hashes, the answer last
    asked: list[int]          # item -> words of the question
    item_of: np.ndarray       # part -> item
    terms: np.ndarray         # sorted word hashes
    first: np.ndarray         # term -> first posting; one more at the end
    part: np.ndarray          # posting -> part
    worth: np.ndarray         # posting -> share of the part's score
    highest: np.ndarray       # term x block -> highest worth

    @classmethod
    def build(cls, items: list[tuple[int, str, str]]) -> ItemIndex:
        """From (id, question, answer) texts."""
        as_words = lambda text: word_hashes(np.frombuffer((text or "").encode(), np.uint8))
        questions = [as_words(q) for _, q, _ in items]
        whole = [np.concatenate([q, as_words(a)]) for q, (_, _, a) in zip(questions, items)]
        # A question is scored alone too, as a long answer would outweigh it.
        alone = [(i, q) for i, q in enumerate(questions) if QUESTION <= len(q) < len(whole[i])]
        parts = [(i, w[at:at + PART]) for i, w in [*enumerate(whole), *alone] for at in range(0, len(w), PART)]
        # Parts of like length share a block, which keeps its highest worths close.
        parts.sort(key=lambda p: len(p[1]))
        words = [w for _, w in parts]
        lengths = np.array([len(w) for w in words], float)
        part = np.repeat(np.arange(len(words)), lengths.astype(int))
        terms, term = np.unique(np.concatenate([*words, np.empty(0, np.uint64)]), return_inverse=True)
        pair, times = np.unique(term.astype(np.int64) * max(1, len(words)) + part, return_counts=True)
        term, part = np.divmod(pair, max(1, len(words)))
        held_by = np.bincount(term, minlength=len(terms))
        # A word that half of the parts hold tells nearly nothing.
        rarity = np.maximum(np.log((len(words) - held_by + 0.5) / (held_by + 0.5)), 0.01)
        norm = 1 - B + B * lengths / max(1.0, lengths.mean() if len(words) else 1.0)
        worth = rarity[term] * times * (K1 + 1) / (times + K1 * norm[part])
        worth /= np.bincount(part, worth, minlength=len(words))[part]
        highest = np.zeros((len(terms), BLOCKS), np.float32)
        np.maximum.at(highest, (term, part * BLOCKS // max(1, len(words))), worth)
        return cls([i for i, _, _ in items], whole, [len(q) for q in questions], np.array([i for i, _ in parts], int),
                   terms, np.searchsorted(term, np.arange(len(terms) + 1)), part, worth, highest)

    def candidates(self, words: np.ndarray) -> dict[int, float]:
        """Items that some passage of the words scores enough on: item -> best score."""
        if not len(self.terms) or not len(words):
            return {}
        near = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[near] == words)
        if not len(at):
            return {}
        # Each word counts once per half.
        half, term = np.divmod(np.unique(at // PART * len(self.terms) + near[at]), len(self.terms))
        starts = np.flatnonzero(np.diff(half, prepend=-1))
        # A passage is two neighbouring halves; halves overlap so none is missed.
        bound = np.zeros((half[-1] + 2, BLOCKS), np.float32)
        bound[half[starts]] = np.add.reduceat(self.highest[term], starts, axis=0)
        bound[:-1] += bound[1:].copy()
        found: dict[int, float] = {}
        for passage in np.flatnonzero((bound >= SCORE).any(axis=1)).tolist():
            inside = np.unique(term[(half >= passage) & (half <= passage + 1)])
            blocks = bound[passage] >= SCORE
            count = self.first[inside + 1] - self.first[inside]
            rows = np.arange(count.sum()) + np.repeat(self.first[inside] - np.cumsum(count) + count, count)
            rows = rows[blocks[self.part[rows] * BLOCKS // len(self.item_of)]]
            scores = np.bincount(self.part[rows], self.worth[rows])
            for part in np.flatnonzero(scores >= SCORE).tolist():
                item = int(self.item_of[part])
                found[item] = max(found.get(item, 0.0), float(scores[part]))
        return found

    def leaks(self, text: np.ndarray) -> list[dict]:
        """Items that the text holds, each with its score and the share of its
        question's and its answer's shingles found."""
        words = word_hashes(text)
        held: dict[int, np.ndarray] = {}
        out = []
        for item, score in sorted(self.candidates(words).items()):
            size = min(SHINGLE, len(self.whole[item]))
            if size not in held:
                held[size] = np.unique(sequence_hashes(words, size))
            there = np.isin(sequence_hashes(self.whole[item], size), held[size])
            # A shingle that reaches into the answer is the answer's.
            asked = max(0, self.asked[item] - size + 1)
            share = lambda part: float(part.mean()) if len(part) else None
            if there.mean() >= OVERLAP or self.asked[item] >= QUESTION and share(there[:asked]) >= OVERLAP:
                out.append({"item_id": self.ids[item], "score": min(1.0, score),
                            "question_overlap": share(there[:asked]), "answer_overlap": share(there[asked:])})
        return out


LEAKS = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                             ("answer_overlap", pa.float64())]))


def _searcher(index):
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.leaks(t) for t in texts_of(texts)], _LEAKS)

    search.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(search, LEAKS).asNondeterministic()


def _searches(documents: DataFrame, items: DataFrame) -> Iterator[tuple[Column, bool]]:
    """For one share of the items after another, the column of leaks in ``text``
    and whether more shares follow.

    ``items`` has item_id and text, or item_id, question and answer. A share's
    index is deleted when the next is asked for, so its results must be written
    by then.
    """
    spark = documents.sparkSession
    if "question" not in items.columns:
        items = split_items(items)
    items = items.select(F.col("item_id").cast("long"), F.lower("question").alias("question"),
                         F.lower("answer").alias("answer")).distinct()
    chars = items.agg(F.sum(F.length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    shares = chars // INDEX_CHARS + 1
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    for share in range(shares):
        held = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(shares)) == share)
        index = spark.sparkContext.broadcast(
            ItemIndex.build(sorted(((r[0], r[1] or "", r[2] or "") for r in held.collect()), key=str)))
        more = share < shares - 1
        yield _searcher(index)(text), more
        if more:
            index.destroy()


def split_items(items: DataFrame) -> DataFrame:
    """Question and answer of items that are one text: the answer is the last
    sentence, the question all before it."""
    last = F.regexp_extract("text", r"[^.!?\n]*[.!?\s]*$", 0)
    return items.select("item_id", "text", last.alias("answer")).select(
        "item_id", F.substring("text", F.lit(1), F.length("text") - F.length("answer")).alias("question"), "answer")


def benchmark_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and item found in it."""
    tables = RunTables(documents.sparkSession, "leaks")
    found = []
    for leaks, more in _searches(documents, items):
        rows = documents.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
        found.append(tables.keep(rows, "found") if more else rows)
    return reduce(DataFrame.unionByName, found)


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    tables = RunTables(documents.sparkSession, "leak-free")
    for leaks, more in _searches(documents, items):
        documents = documents.where(F.size(leaks) == 0)
        documents = tables.keep(documents, "documents") if more else documents
    return documents
