"""Ranks documents for queries by the words they share, term at a time.

The documents are indexed in blocks, each with a postings list for every term of
the queries. A block is searched from a query's rarest term to its commonest.
Each document met gets an accumulator for its score, until what the terms ahead
can still give is less than the k-th best score so far. From then on no new
document can come among the best, so the rest of the lists only add to those
that have an accumulator. Scores are therefore exact, and common terms cheap.

Scores follow BM25 with whole numbers. A term is a run of letters and digits or
of characters beyond ASCII, A-Z as a-z; terms are compared by 64-bit hashes.

Defined results: texts that are null or have no terms are found by nothing and
not counted; repeated rows count and are ranked each; equal scores go by
doc_id, a missing one last; query rows that share an item_id are read as one
query; queries without terms, and empty tables, give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.tables import RunTables
from brisa.llm.words import texts_of, word_hashes

TOP = 10
#: Length of a document against the average one, in percent of its weight.
LENGTH_WEIGHT = 75
#: Characters of queries that are searched for at a time.
QUERY_CHARS = 16_000_000

_BYTES = np.arange(256, dtype=np.uint8)
_TERM = np.where((_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8)), _BYTES, np.uint8(0x20))
_NO_ID = np.iinfo(np.int64).max
_INDEX = ("ids array<long>, lengths array<long>, terms array<int>, holders array<int>, places array<int>, "
          "times array<int>, n_terms long")


def term_hashes(text: np.ndarray) -> np.ndarray:
    """One hash per term of UTF-8 bytes, in order."""
    return word_hashes(_TERM[text])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [term_hashes(t).view(np.int64) for t in texts_of(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({"item_id": batch.column("item_id"), "terms": pa.array(terms, pa.list_(pa.int64()))})


def _indexer(sent):
    """Turns batches of documents into one index block each."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            lengths, found = [], []
            for text in texts_of(batch.column("text")):
                hashes = term_hashes(text)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found.append(np.unique(at[known[at] == hashes], return_counts=True))
                lengths.append(len(hashes))
            lengths = np.array(lengths, np.int64)
            held = np.flatnonzero(lengths)
            if not len(held):
                continue
            term = np.concatenate([found[i][0] for i in held])
            order = np.argsort(term, kind="stable")
            place = np.repeat(np.arange(len(held)), [len(found[i][0]) for i in held])[order]
            times = np.concatenate([found[i][1] for i in held])[order]
            terms, holders = np.unique(term, return_counts=True)
            row = {"ids": batch.column("doc_id").take(pa.array(held)), "lengths": lengths[held], "terms": terms,
                   "holders": holders, "places": place, "times": times}
            kinds = {"ids": pa.int64(), "lengths": pa.int64()}
            columns = {name: pa.array([values], pa.list_(kinds.get(name, pa.int32()))) for name, values in row.items()}
            yield pa.RecordBatch.from_pydict(columns | {"n_terms": pa.array([int(lengths.sum())])})

    return index


class Best:
    """The best documents for each query among those offered so far."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.scores = [np.empty(0, np.int64)] * queries
        self.ids = [np.empty(0, np.int64)] * queries

    def bar(self, query: int) -> int:
        """The score that a document must reach to count."""
        have = self.scores[query]
        return int(have[-1]) if len(have) == self.top else 1

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        first = np.lexsort((ids, -scores))[:self.top]
        self.scores[query], self.ids[query] = scores[first], ids[first]


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], size: int, bar: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The best documents of a block of ``size``: their places and scores.

    ``lists`` holds (places, gains) per term, rarest first. Documents below
    ``bar`` are of no use; all that can be among the ``top`` best are returned.
    """
    highest = [int(gains.max()) for _, gains in lists]
    ahead = np.cumsum(highest[::-1])[::-1]
    score = np.zeros(size, np.int64)
    opening = True
    for (places, gains), most in zip(lists, ahead.tolist()):
        if opening:
            if size > top:
                bar = max(bar, int(np.partition(score, size - top)[size - top]))
            opening = most >= bar
        if not opening:
            has = score[places] > 0
            places, gains = places[has], gains[has]
        score[places] += gains
    if size > top:
        bar = max(bar, int(np.partition(score, size - top)[size - top]))
    found = np.flatnonzero(score >= bar)
    return found, score[found]


def _searcher(sent, n_documents: int, n_terms: int, top: int):
    """Searches index blocks; each task returns the best of all its blocks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, queries, weight = sent.value
        best = Best(len(items), top)
        for batch in batches:
            for row in range(batch.num_rows):
                column = lambda name: batch.column(name)[row].values
                ids = column("ids").fill_null(_NO_ID).to_numpy()
                terms, holders, places, times, lengths = (
                    column(n).to_numpy().astype(np.int64) for n in ("terms", "holders", "places", "times", "lengths"))
                size_part = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths * n_documents // n_terms
                gain = 1_000_000_000 * times // (1000 * times + 8 * size_part[places])
                ends = np.cumsum(holders)
                starts = ends - holders
                where = np.full(len(weight), -1)
                where[terms] = np.arange(len(terms))
                for query, (asked, repeats) in enumerate(queries):
                    at = where[asked]
                    lists = [(places[starts[i]:ends[i]], gain[starts[i]:ends[i]] * w)
                             for i, w in zip(at[at >= 0].tolist(), (repeats * weight[asked])[at >= 0].tolist()) if w]
                    if lists:
                        found, scores = search_block(lists, len(ids), best.bar(query), top)
                        best.offer(query, scores, ids[found])
        counts = [len(s) for s in best.scores]
        if sum(counts):
            ids = np.concatenate(best.ids)
            yield pa.RecordBatch.from_pydict({
                "item_id": items.take(pa.array(np.repeat(np.arange(len(items)), counts))),
                "doc_id": pa.array(ids, mask=ids == _NO_ID), "score": pa.array(np.concatenate(best.scores))})

    return search


def _search(documents: DataFrame, rows: pa.Table, run: RunTables, top: int) -> DataFrame:
    """The best documents for some queries (item_id, terms)."""
    spark = documents.sparkSession
    items = rows.column("item_id").combine_chunks()
    asked = [np.unique(np.asarray(t, np.int64).view(np.uint64), return_counts=True)
             for t in rows.column("terms").to_pandas()]
    known = np.unique(np.concatenate([terms for terms, _ in asked]))
    blocks = run.keep(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                      .mapInArrow(_indexer(spark.sparkContext.broadcast(known)), _INDEX), "index")
    n_documents, n_terms = blocks.agg(F.sum(F.size("ids")), F.sum("n_terms")).first()
    # One row per term of the queries at most.
    held = (blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("list")).groupBy("list.terms")
            .agg(F.sum("list.holders").alias("n")).toArrow())
    weight = np.zeros(len(known), np.int64)
    for term, n in zip(held.column("terms").to_pylist(), held.column("n").to_pylist()):
        weight[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
    # A term weighs the more the rarer it is.
    queries = []
    for terms, repeats in asked:
        places = np.searchsorted(known, terms)
        order = np.argsort(-weight[places], kind="stable")
        queries.append((places[order], repeats[order]))
    sent = spark.sparkContext.broadcast((items, queries, weight))
    return blocks.mapInArrow(_searcher(sent, n_documents or 0, n_terms or 1, top), "item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``top`` best documents.

    Items are searched for in shares of about ``QUERY_CHARS`` characters, so
    that driver and tasks hold one share's terms at a time.
    """
    spark = documents.sparkSession
    run = RunTables(spark, "lexical-search")
    texts = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    asked = run.keep(texts.mapInArrow(_query_terms, "item_id long, terms array<long>").where(F.size("terms") > 0), "queries")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shares = chars // QUERY_CHARS + 1
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for share in range(shares):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(shares)) == share).toArrow()
        if rows.num_rows:
            found = found.union(run.keep(_search(documents, rows, run, top), "found"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")
