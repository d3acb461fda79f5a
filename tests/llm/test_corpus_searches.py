"""Repeated lines, token alignment and ranked search against brute force.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from brisa.llm import lexical_search, token_alignment

LONG = "this line stands in very many documents of the corpus"
ODD = [None, "", "\n", " \t\r\n\n", LONG, LONG.upper() + "  \r\n" + LONG, "É" * 40, "é" * 40]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- repeated lines


def without_repeats(rows: list[tuple[int, str | None]]) -> Counter:
    """(doc_id, lines, dropped, digest) of each row, document by document."""
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(fold)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    goes = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and max(holders[key(line)]) != i
    out = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not goes(i, line)]
        out[i, len(lines), len(lines) - len(kept), sha("\n".join(kept))] += 1
    return out


# ---------------------------------------------------------------- ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranking(texts: list[str | None], queries: dict[int, str | None], top: int) -> set:
    counts = [Counter(terms(t)) for t in texts]
    n, total = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    held = Counter(t for c in counts for t in c)
    out = set()
    for item, query in queries.items():
        scored = []
        for i, c in enumerate(counts):
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(query) if c[t])
            if score:
                scored.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)}
    return out


def test_block_search_stops_opening_accumulators():
    rare, common = np.array([3, 5]), np.arange(10)
    found, scores = lexical_search.search_block(
        [(rare, np.array([90, 80])), (common, np.full(10, 7))], 10, 1, 2)
    assert dict(zip(found.tolist(), scores.tolist())) == {3: 97, 5: 87}


# ---------------------------------------------------------------- token alignment


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def tokens_of(text: str, folder: str) -> tuple[list, list]:
    """(id, start, end) of both tokenizers' tokens, each over the whole text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(f"{folder}/{token_alignment.BYTE_LEVEL}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECES}")
    byte = token_alignment._byte_level_bytes()
    size_a = lambda i: len(bytes(byte[c] for c in a.id_to_token(i)))
    piece = lambda i: b.id_to_piece(i)
    text_b = lambda i: bytes([int(piece(i)[3:5], 16)]) if b.is_byte(i) else piece(i).replace("▁", " ").encode()
    ids_b = b.encode(text)
    if b"".join(map(text_b, ids_b)) != (" " + text).encode():
        return [], []
    out = []
    for ids, size in ((a.encode(" " + text, add_special_tokens=False).ids, size_a), (ids_b, lambda i: len(text_b(i)))):
        at, rows = 0, []
        for i in ids:
            rows.append((i, at, at + size(i)))
            at += size(i)
        out.append(rows)
    return out[0], out[1]


def test_pointers_reach_the_last_token_of_a_long_group():
    # Tokens of two bytes on one side, shifted by one byte on the other: all in one group.
    n = 1000
    start = np.concatenate([np.arange(0, 2 * n, 2), np.concatenate([[0], np.arange(1, 2 * n, 2)])])
    end = np.concatenate([np.arange(2, 2 * n + 1, 2), np.concatenate([np.arange(1, 2 * n, 2), [2 * n]])])
    side = np.repeat([0, 1], [n, n + 1])
    order = np.lexsort((side, end))
    assert set(token_alignment.last_of_groups(start[order], end[order], side[order]).tolist()) == {2 * n}


# ---------------------------------------------------------------- edge cases of stages


def test_a_long_run_beside_an_address_is_searched_quickly():
    import time

    from brisa.llm import secrets

    rule = next(r for r in secrets.RULES if r.kind == "url_login")
    # A made-up login.
    text = "see https://example.org and " + "a1" * 500_000 + " ftp://user:pass@example.org"
    start = time.monotonic()
    assert [m.group() for m in re.finditer(rule.pattern, text, rule.flags)] == ["ftp://user:pass@"]
    assert time.monotonic() - start < 5
