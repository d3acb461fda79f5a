"""Documents and their neighbours by id, and fingerprints compared in order."""

import random

import pytest

from brisa.llm import fingerprint

SCHEMA = "doc_id long, text string, part string"


@pytest.mark.parametrize("ids", [
    range(40), [7], [-2**63, 2**63 - 1, 0], [*range(3000), 10**15, 10**17], [x * x * x for x in range(-50, 1500)], []])
def test_next_lower_id(spark, ids):
    ids = list(ids)
    texts = {i: None if i % 7 == 3 else f"text {i}" for i in ids}
    rows = random.Random(1).sample(ids, len(ids))
    frame = spark.createDataFrame([(i, texts[i], "clashing") for i in rows], SCHEMA)
    order = sorted(ids, reverse=True)
    wanted = {(i, texts[i], texts[after]) for i, after in zip(order, order[1:] + order[:1])}
    found = fingerprint.with_next(frame).collect()
    assert len(found) == len(ids) and {tuple(r) for r in found} == wanted


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", ""), (1, "b", ""), (2, "c", ""), (None, "d", ""), (None, None, "")]
    found = {tuple(r) for r in fingerprint.with_next(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {(2, "c", "b"), (1, "b", "a"), (None, "d", None), (None, None, "c")} <= found and len(found) == 5


def anchors_of(words: list[str]) -> int:
    return len(words) - fingerprint.WORDS + 1
