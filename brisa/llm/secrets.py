"""Finds secrets in texts with a trigram index in front of the patterns.

From each pattern follows which three-letter strings a text must hold to
match it, as alternatives of which each lists strings needed together. A
segment of texts is indexed once by those trigrams; intersecting their
postings leaves the texts worth a search. Patterns without any required
trigram search every text.

Defined results: null and empty texts have no spans; matches of one kind do
not overlap, those of different kinds may; texts are searched whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as grammar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.llm.words import texts_of


@dataclass(frozen=True)
class Rule:
    """``group`` must have at least ``least`` characters, else a match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    flags: int = re.ASCII


#: A key from its first line through its last. Where the last is missing, or
#: belongs to something else, the header lines and base64 that follow the first.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----|"
    r"(?:(?:\s|\\[nr])++(?:Proc-Type|DEK-Info):[^\n\\]*+)*+"
    r"(?:(?:[\s\"'>#*+]|\\[nr])++(?:[A-Za-z0-9+/]{32,}+={0,2}|[A-Za-z0-9+/]++={1,2})|"
    r"[\x20\t\r]*+\n[\x20\t>#*]*+[A-Za-z0-9+/]++(?=[\x20\t\r]*(?:\n|\Z)))*+)")

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("private_key", _PRIVATE_KEY),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    # A scheme has a bounded length, so that a long run of letters is searched in linear time.
    Rule("url_login", r"[A-Za-z][A-Za-z0-9+.-]{0,30}://[^\s:/@]+:[^\s:/@]+@"),
)
BASE_KINDS = ("assign", "access", "hex")
SEGMENT = 1 << 22
_MOST_STRINGS = 64

#: What a pattern needs: all clauses; of a clause, any one set of trigrams.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that any match of ``pattern`` must hold."""
    clauses: Query = []

    def require(strings: set[str]) -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            clauses.append(sorted(sets, key=sorted))

    def strings_of(parts) -> set[str] | None:
        """All strings the parts can match, or None where they are too many."""
        found = {""}
        for kind, value in parts:
            more = strings_of_one(kind, value)
            if more is None or len(found) * len(more) > _MOST_STRINGS:
                return None
            found = {a + b for a in found for b in more}
        return found

    def strings_of_one(kind, value) -> set[str] | None:
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.SUBPATTERN:
            return strings_of(value[3])
        if kind is op.BRANCH:
            each = [strings_of(branch) for branch in value[1]]
            return None if None in each else set().union(*each)
        if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 3:
            once = strings_of(value[2])
            found = set() if once is None else {""} if value[0] == 0 else set()
            for n in range(max(1, value[0]), value[1] + 1):
                if once is None or len(once) ** n > _MOST_STRINGS:
                    return None
                found |= strings_of(list(value[2]) * n)
            return found
        return None

    now = {""}
    for kind, value in grammar.parse(pattern):
        more = strings_of_one(kind, value)
        if more is None or len(now) * len(more) > _MOST_STRINGS:
            require(now)
            now = more or {""}
        else:
            now = {a + b for a in now for b in more}
    require(now)
    return clauses


class TrigramIndex:
    """Postings of the trigrams that ``queries`` mention, per segment of texts."""

    def __init__(self, queries: list[Query]):
        self.queries = queries
        grams = sorted({g for q in queries for clause in q for option in clause for g in option})
        self.code = {g: int.from_bytes(g.encode(), "big") for g in grams}
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[list(self.code.values())] = True
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[ord("A"):ord("Z") + 1] += 32

    def candidates(self, texts: list[np.ndarray]) -> list[np.ndarray | range]:
        """For each query, the texts of the segment that may match."""
        joined = self.lower[np.concatenate([*texts, np.zeros(2, np.uint8)])].astype(np.int32)
        code = joined[:-2] << 16 | joined[1:-1] << 8 | joined[2:]
        at = np.flatnonzero(self.wanted[code])
        ends = np.cumsum([len(t) for t in texts])
        row, code = np.searchsorted(ends, at, side="right"), code[at]
        postings = {g: np.unique(row[code == c]) for g, c in self.code.items()}
        everything = np.arange(len(texts))

        def having(option: frozenset[str]) -> np.ndarray:
            rows = everything
            for gram in sorted(option, key=lambda g: len(postings[g])):
                rows = np.intersect1d(rows, postings[gram], assume_unique=True)
            return rows

        found = []
        for query in self.queries:
            rows = everything
            for clause in query:
                rows = np.intersect1d(rows, np.unique(np.concatenate([having(o) for o in clause])))
            found.append(rows)
        return found


def _searcher(rules: tuple[Rule, ...]):
    """(compiled pattern, group, least length) per rule. A minimum over a whole
    match that is one repeated class can be part of the pattern: such runs are
    maximal either way."""
    found = []
    for rule in rules:
        text = rule.pattern
        if rule.group == 0 and rule.least and re.fullmatch(r"\[[^]]+\]\+", text):
            text = f"{text[:-1]}{{{rule.least},}}"
        found.append((rule.kind, re.compile(text, rule.flags), rule.group, rule.least))
    return found


def span_finder(rules: tuple[Rule, ...] = RULES):
    """A column function: text to array of (kind, start, end), by start and
    then in the order of the rules; code points, end exclusive."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    state = {}

    def find(texts: pa.Array) -> pa.Array:
        if not state:
            state["index"] = TrigramIndex([trigram_query(r.pattern) for r in rules])
            state["search"] = _searcher(rules)
        out: list[list] = [[] for _ in range(len(texts))]

        def search(first: int, segment: list[np.ndarray]) -> None:
            read: dict[int, str] = {}
            for (name, pattern, group, least), rows in zip(state["search"], state["index"].candidates(segment)):
                for row in rows.tolist():
                    if row not in read:
                        read[row] = segment[row].tobytes().decode("utf-8", "replace")
                    out[first + row] += [(m.start(), name, m.end()) for m in pattern.finditer(read[row])
                                         if m.end(group) - m.start(group) >= least]

        segment, size, first = [], 0, 0
        for row, text in enumerate(texts_of(texts)):
            segment.append(text)
            size += len(text)
            if size >= SEGMENT or row == len(texts) - 1:
                search(first, segment)
                segment, size, first = [], 0, row + 1
        # Sorting by start alone is stable, so ties stay in rule order.
        return pa.array([[{"kind": k, "start": s, "end": e} for s, k, e in sorted(spans, key=lambda x: x[0])]
                         for spans in out], kind)

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, "array<struct<kind:string,start:long,end:long>>").asNondeterministic()


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with a column ``secrets``: array of (kind, start, end)."""
    return documents.withColumn("secrets", span_finder(rules)(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def redacted(text: Column, secrets: Column) -> Column:
    """The text with each secret replaced by its kind in brackets. Where spans
    overlap, the one that starts first names the whole."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    step = lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
        s["end"].alias("at"),
        F.when(s["start"] >= done["at"], F.concat(
            done["text"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
            F.lit("["), s["kind"], F.lit("]"))).otherwise(done["text"]).alias("text")))
    rest = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document, how many secrets of the three base kinds it holds, a
    digest of those spans, and all spans as text ``kind:start:end,...``."""
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(documents.select("doc_id", "text")).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with secrets redacted and n_chars, where there is one, set
    to the new length."""
    names = documents.columns
    found = find_secrets(documents.select(F.struct("*").alias("row"), "text"))
    text = redacted(F.col("row.text"), F.col("secrets"))
    length = F.length("text").cast(documents.schema["n_chars"].dataType) if "n_chars" in names else None
    changed = found.select(text.alias("text"), "row")
    return changed.select(*(
        F.col("text") if c == "text" else length.alias(c) if c == "n_chars" else F.col(f"row.`{c}`") for c in names))
