"""Word and shingle hashes of a text, computed on whole numpy arrays.

Words are the runs of bytes other than space and tab to carriage return;
A-Z count as a-z. Equal words have equal 64-bit hashes on every machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SHINGLE = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _powers_of(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 14), base, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def _hash_block(block: np.ndarray) -> np.ndarray:
    n = len(block)
    space = np.ones(n + 2, bool)
    space[1:-1] = _SPACE[block]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # A word's polynomial hash is the difference of two running sums, scaled
    # back by its start.
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[block] * _powers_of("up", _ODD, n), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers_of("down", _INVERSE, n)[starts])


def word_hashes(text: np.ndarray) -> np.ndarray:
    """One hash per word of UTF-8 bytes, in order. Long texts are taken in
    blocks cut at white space, so working memory stays a small multiple of
    ``BLOCK`` plus eight bytes per word."""
    if len(text) <= BLOCK:
        return _hash_block(text)
    parts, at = [], 0
    while at < len(text):
        end = min(at + BLOCK, len(text))
        while end < len(text) and not _SPACE[text[end]]:
            rest = np.flatnonzero(_SPACE[text[end:end + BLOCK]])
            end = end + int(rest[0]) if len(rest) else min(end + BLOCK, len(text))
        parts.append(_hash_block(text[at:end]))
        at = end
    return np.concatenate(parts)


def sequence_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` words; fewer words count as one run."""
    n = len(words)
    if not n:
        return words
    size = min(k, n)
    run = np.full(n - size + 1, size, np.uint64)
    for j in range(size):
        run = run * _ODD + words[j:n - size + 1 + j]
    return mix(run)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. Sorting is many times faster
    here than the hash table that numpy's own function builds."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def shingle_set(text: np.ndarray, k: int = SHINGLE) -> np.ndarray:
    """The text's distinct shingles as sorted hashes."""
    return np.unique(sequence_hashes(word_hashes(text), k))


def texts_of(column: pa.Array):
    """Each text of an Arrow string column as UTF-8 bytes, without copying;
    a null counts as empty."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    for i in range(len(column)):
        yield raw[at[i]:at[i + 1]]


def long_lists(rows: list[np.ndarray]) -> pa.Array:
    """Arrow list<int64> column of hash arrays."""
    ends = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=ends[1:])
    flat = np.concatenate(rows) if rows else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def longs(values: list[int] | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))
