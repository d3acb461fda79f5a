"""Aligns the tokens that two tokenizers give for the same texts.

Tokens of one tokenizer rarely end where the other's do. Two tokens are linked
where their byte ranges overlap, and linked tokens form groups, the smallest
pieces of text that both cut out whole. Groups are found by pointer jumping:
each token points to the token furthest right that it overlaps, and every step
replaces a pointer by that token's own pointer, until all tokens of a group
point to its last one. All tokens of many words take each step together.

Both tokenizers cut at a single space between two words, so the words between
such spaces are aligned once a block of documents, however often they occur.
How many documents hold a pair of ids linked is counted block by block, then
over all blocks, and the totals go back to the blocks that have the pair. No
task holds more than one block and the pairs in it.

Defined results: texts that are null, empty, or not given back byte by byte by
both tokenizers have no tokens; rows are taken one by one, so repeated ones
count each; a missing doc_id stays missing; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.tables import RunTables
from brisa.llm.words import distinct

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: Characters of text aligned at a time; a longer text is a block of its own.
BLOCK_CHARS = 1_500_000
#: Blocks that a task holds in memory when it writes or reads them.
BLOCKS_AT_ONCE = 2

#: How byte-level vocabularies cut a text before they join bytes to tokens.
_CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space with a word on either side, and one without.
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r"(?:\A|\s) | (?:\s|\Z)")


def words_of(text: str) -> list[str]:
    """The text cut at each single space that stands between two words."""
    return _BETWEEN.split(text) if _ODD_SPACE.search(text) else text.split(" ")


def _byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones for themselves, the others for the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelTokenizer:
    """A byte-level BPE file whose ids follow the order of its merges."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["id"] for t in described["added_tokens"]}
        byte = _byte_level_bytes()
        ranks = {bytes(byte[c] for c in token): i for token, i in described["model"]["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_CUT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token

    def encode(self, words: list[str]) -> list[list[int]]:
        one = self.encoding.encode_ordinary
        return [one(" " + w) for w in words]


class PieceTokenizer:
    """A sentencepiece model; it puts the space before a text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{path} has tokens that reach into the next word")
        self.token_bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                            for i, p in zip(ids, pieces)]

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


@cache
def _tokenizers(folder: str) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    return ByteLevelTokenizer(os.path.join(folder, BYTE_LEVEL)), PieceTokenizer(os.path.join(folder, PIECES))


def last_of_groups(start: np.ndarray, end: np.ndarray, side: np.ndarray) -> np.ndarray:
    """For each token the last token of its group.

    Tokens are ordered by end, then side; those of one side do not overlap. A
    token's furthest overlapping one is the other side's last to start before
    its end, unless the token itself reaches further.
    """
    points = np.arange(len(end))
    for one in (0, 1):
        own, other = np.flatnonzero(side == one), np.flatnonzero(side != one)
        furthest = other[np.searchsorted(start[other], end[own]) - 1]
        points[own] = np.maximum(own, furthest)
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points
        points = further


@dataclass
class AlignedWords:
    """Words with their tokens aligned; ``links`` holds a row per link."""

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    links: np.ndarray


class _Side:
    """One tokenizer's tokens of some words, one after the other."""

    def __init__(self, tokenizer, words: list[str], text: list[bytes]):
        rows = tokenizer.encode(words)
        self.count = np.fromiter(map(len, rows), np.int64, len(rows))
        self.ids = np.fromiter(chain.from_iterable(rows), np.int64, int(self.count.sum()))
        self.size = np.fromiter(map(len, tokenizer.token_bytes), np.int64)[self.ids]
        given = [tokenizer.token_bytes[i] for i in self.ids.tolist()]
        self.word = np.repeat(np.arange(len(words)), self.count)
        # Words of the right lengths are right if all of them together are.
        fits = np.bincount(self.word, self.size, len(words)) == np.fromiter(map(len, text), np.int64, len(text))
        self.whole = fits
        if not fits.all() or b"".join(given) != b"".join(text):
            last = np.cumsum(self.count)
            self.whole = np.array([b"".join(given[i:j]) == t for i, j, t in zip(last - self.count, last, text)], bool)

    def keep(self, whole: np.ndarray) -> None:
        """Leave out the tokens of all other words, and place the rest."""
        stays = whole[self.word]
        self.ids, self.size, self.word = self.ids[stays], self.size[stays], self.word[stays]
        self.count = np.where(whole, self.count, 0)
        self.end = np.cumsum(self.size)
        self.start = self.end - self.size


def align_words(words: list[str], a, b) -> AlignedWords:
    """Align the tokens of each word with a space before it. A link is written
    as one number, its A id times the size of B's vocabulary plus its B id."""
    text = [(" " + w).encode() for w in words]
    left, right = _Side(a, words, text), _Side(b, words, text)
    # Words that a tokenizer changes have no tokens.
    whole = left.whole & right.whole
    left.keep(whole)
    right.keep(whole)
    side = np.repeat([0, 1], [len(left.ids), len(right.ids)])
    end = np.concatenate([left.end, right.end])
    order = np.lexsort((side, end))
    last = np.empty(len(order), np.int64)
    last[order] = last_of_groups(np.concatenate([left.start, right.start])[order], end[order], side[order])

    # B tokens from the first that ends after an A token's start to the last that starts before its end.
    first = np.searchsorted(right.end, left.start, "right")
    n_linked = np.searchsorted(right.start, left.end) - first
    linked = np.arange(n_linked.sum()) + np.repeat(first - np.cumsum(n_linked) + n_linked, n_linked)
    links = np.repeat(left.ids, n_linked) * len(b.token_bytes) + right.ids[linked]

    new_group = np.diff(last[:len(left.ids)], prepend=-1) != 0
    per_word = lambda weight: np.bincount(left.word, weight, len(words)).astype(np.int64)
    groups = _as_text(np.concatenate([left.ids, right.ids]), np.concatenate([left.word, right.word]), last, side)
    texts = np.full(len(words), "", object)
    texts[np.flatnonzero(whole)] = groups
    return AlignedWords(whole, left.count, right.count, per_word(new_group), per_word(n_linked), texts.tolist(), links)


@cache
def _names(size: int) -> np.ndarray:
    """Each id below ``size`` as text, with each mark that may follow it."""
    return np.array([f"{i}{mark}" for mark in ",|;\n" for i in range(size)], object)


def _as_text(ids: np.ndarray, word: np.ndarray, group: np.ndarray, side: np.ndarray) -> list[str]:
    """The groups of each word that has tokens, as ``a1,a2|b1;a3|b2``."""
    order = np.lexsort((side, group))
    ids, word, group, side = ids[order], word[order], group[order], side[order]
    differs = lambda values: np.append(values[1:] != values[:-1], True)[:len(ids)]
    mark = np.where(differs(word), 3, np.where(differs(group), 2, np.where(differs(side), 1, 0)))
    size = int(ids.max(initial=0)) // 10_000 * 10_000 + 10_000
    return "".join(_names(size)[mark * size + ids].tolist()).split("\n")[:-1]


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """(doc_ids, texts) of about ``BLOCK_CHARS`` characters each."""
    for batch in batches:
        first, texts, chars = 0, [], 0
        for i, text in enumerate(batch.column("text")):
            texts.append(text.as_py())
            chars += len(texts[-1] or "")
            if chars >= BLOCK_CHARS or i == batch.num_rows - 1:
                yield batch.column("doc_id").slice(first, len(texts)), texts
                first, texts, chars = i + 1, [], 0


def _align_texts(texts: list[str | None], folder: str) -> tuple[AlignedWords, list[np.ndarray]]:
    """The distinct words of some texts, aligned, and each text's words in
    order; a text without tokens has none."""
    number = defaultdict(count().__next__)
    inside = [np.fromiter(map(number.__getitem__, words_of(t)), np.int32) if t else np.empty(0, np.int32) for t in texts]
    aligned = align_words(list(number), *_tokenizers(folder))
    return aligned, [words if aligned.whole[words].all() else words[:0] for words in inside]


def _groups(folder: str):
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _blocks_of(batches):
            aligned, inside = _align_texts(texts, folder)
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "groups": pa.array(
                [";".join([aligned.groups[w] for w in words.tolist()]) for words in inside], pa.string())})

    return groups


_DOCS = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                            ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]))
_PROFILE = ("block long, docs array<struct<doc_id:long,n_words:long,n_a:long,n_b:long,n_groups:long,n_links:long,"
            "groups_sha256:string>>, words array<int>, n_linked array<int>, links array<int>, pairs array<long>, "
            "holders array<int>")


def _profile(folder: str):
    """One row per block: its documents, the words of each, the links of each
    distinct word, and how many of the block's documents hold each pair."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = count(TaskContext.get().partitionId() << 32)
        for ids, texts in _blocks_of(batches):
            aligned, inside = _align_texts(texts, folder)
            n_words = np.array([len(words) for words in inside])
            words, doc = np.concatenate(inside), np.repeat(np.arange(len(inside)), n_words)
            total = lambda of: np.bincount(doc, of[words], len(inside)).astype(np.int64)
            digests = [hashlib.sha256(";".join([aligned.groups[w] for w in own.tolist()]).encode()).hexdigest()
                       if len(own) else "" for own in inside]
            docs = pa.StructArray.from_arrays(
                [ids, *map(pa.array, (n_words, total(aligned.n_a), total(aligned.n_b), total(aligned.n_groups),
                                      total(aligned.n_links), digests))], fields=list(_DOCS.value_type))

            pairs, links = np.unique(aligned.links, return_inverse=True)
            doc, word = np.divmod(distinct(doc * len(aligned.whole) + words), len(aligned.whole))
            n = aligned.n_links[word]
            at = np.arange(n.sum()) + np.repeat((np.cumsum(aligned.n_links) - aligned.n_links)[word] - np.cumsum(n) + n, n)
            held = distinct(np.repeat(doc, n) * len(pairs) + links[at]) % max(len(pairs), 1)
            ints = lambda values: pa.array([values], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([next(blocks)]), "docs": pa.ListArray.from_arrays([0, len(docs)], docs),
                "words": ints(words), "n_linked": ints(aligned.n_links), "links": ints(links),
                "pairs": pa.array([pairs], pa.list_(pa.int64())), "holders": ints(np.bincount(held, minlength=len(pairs)))})

    return profile


_REPORT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def _rate(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of a block's pairs over each document's links."""
    column = lambda name: block.column(name)[0].values
    docs = column("docs")
    words, n_linked, links = (column(name).to_numpy() for name in ("words", "n_linked", "links"))
    order = np.argsort(pairs.column("pair").to_numpy())
    owner = np.repeat(np.arange(len(n_linked)), n_linked)
    doc = np.repeat(np.arange(len(docs)), docs.field("n_words").to_numpy())

    def summed(name: str) -> pa.Array:
        # Whole numbers, exact as doubles far beyond what one block can reach.
        per_word = np.bincount(owner, pairs.column(name).to_numpy()[order][links], len(n_linked))
        return pa.array(np.bincount(doc, per_word[words], len(docs)).astype(np.int64))

    found = {name: docs.field(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    return pa.table(found | {"n_best": summed("best"), "count_sum": summed("documents"),
                             "groups_sha256": docs.field("groups_sha256")})


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def token_groups(documents: DataFrame, folder: str) -> DataFrame:
    """(doc_id, groups): the ids of both tokenizers in ``folder``, group by
    group, as ``a1,a2|b1;a3|b2,b3``."""
    return _texts(documents).mapInArrow(_groups(folder), "doc_id long, groups string")


def alignment_report(documents: DataFrame, folder: str) -> DataFrame:
    """Per document its tokens, groups and links, and how usual its links are:
    ``count_sum`` adds up how many documents hold each linked pair of ids, and
    ``n_best`` counts the links that no other pair with their A id exceeds."""
    run = RunTables(documents.sparkSession, "token-alignment")
    size_b = len(_tokenizers(folder)[1].token_bytes)
    blocks = run.keep(_texts(documents).mapInArrow(_profile(folder), _PROFILE), "blocks", rows_at_once=BLOCKS_AT_ONCE)
    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("p")).select(
        "block", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders"))
    of_a = Window.partitionBy(F.floor(F.col("pair") / size_b))
    totals = (held.groupBy("pair").agg(F.sum("holders").alias("documents"))
              .withColumn("best", (F.col("documents") == F.max("documents").over(of_a)).cast("int")))
    rated = held.select(F.col("block").alias("held_in"), "pair").join(totals, "pair")
    return (blocks.drop("pairs", "holders").groupBy("block").cogroup(rated.groupBy("held_in"))
            .applyInArrow(_rate, _REPORT))
