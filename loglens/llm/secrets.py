"""Secret scan through a trigram inverted index.

Each rule is a regular expression.  From it a Boolean query over trigrams is
derived that every matching text satisfies.  Each batch of documents gets an
inverted index from trigram to documents; intersecting postings leaves the
few candidates that the expression then verifies.  A rule without mandatory
trigrams, such as a run of hexadecimal digits, scans every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import count_of, documents, span_list


class Rule(NamedTuple):
    """``pattern`` finds spans of ``kind``; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=8, any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    # Runs are maximal, so the least length may stand in the pattern.
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Published formats of well-known credentials.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"

# A part of a pattern with more possible texts than this counts as "anything".
MAX_STRINGS = 64

Clause = list[frozenset[bytes]]  # one of these trigram sets has to be present as a whole


def _trigrams(text: str) -> frozenset[bytes]:
    raw = text.encode().lower()
    return frozenset(raw[i : i + 3] for i in range(len(raw) - 2))


def _clause(strings: set[str]) -> list[Clause]:
    options = [_trigrams(s) for s in strings]
    return [options] if all(options) else []


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that hold for every text with a match, in lower case; none if nothing is mandatory.

    Understands literals, escapes of punctuation and ``\\xHH``, classes,
    groups, ``|`` and the quantifiers ``? * + {m,n}``; anything else raises.
    """
    tokens = re.findall(r"\\x[0-9A-Fa-f]{2}|\\[^A-Za-z0-9]|\[\^?\]?[^\]]*\]|\{\d+(?:,\d*)?\}|[^\\\[{]", pattern)
    if "".join(tokens) != pattern or re.search(r"\(\?|[*+?}][+?]", pattern.replace(r"\+", "").replace(r"\?", "")):
        raise ValueError(f"not understood: {pattern}")
    tokens.reverse()

    def options() -> tuple[set[str] | None, list[Clause]]:
        found = [sequence()]
        while tokens and tokens[-1] == "|":
            tokens.pop()
            found.append(sequence())
        if len(found) == 1:
            return found[0]
        if all(strings is not None for strings, _ in found):
            return set().union(*(strings for strings, _ in found)), []
        return None, []

    def sequence() -> tuple[set[str] | None, list[Clause]]:
        texts, clauses, exact = {""}, [], True
        while tokens and tokens[-1] not in "|)":
            strings, inner = atom()
            joined = None if strings is None else {a + b for a, b in product(texts, strings)}
            if joined is None or len(joined) > MAX_STRINGS:
                clauses += _clause(texts) + inner
                texts, exact = strings or {""}, False
            else:
                texts = joined
        return (texts, []) if exact else (None, clauses + _clause(texts))

    def atom() -> tuple[set[str] | None, list[Clause]]:
        token = tokens.pop()
        strings, inner = {token}, []
        if token == "(":
            strings, inner = options()
            tokens.pop()
        elif token[0] == "\\":
            strings = {chr(int(token[2:], 16)) if token[1] == "x" else token[1]}
        elif token == "." or token[0] == "[" and re.search(r".-.|\^|\\", token[1:-1]):
            strings = None
        elif token[0] == "[":
            strings = set(token[1:-1])
        if tokens and (tokens[-1] in "?*+" or tokens[-1][0] == "{"):
            times = tokens.pop()
            if times == "?" and strings is not None:
                return strings | {""}, []
            if times in "?*" or times.startswith("{0"):
                return None, []
            return None, inner or _clause(strings or {""})
        return strings, inner

    strings, clauses = options()
    return clauses if strings is None else _clause(strings)


class TrigramIndex:
    """Postings, for the trigrams that rules ask for, over one batch of texts."""

    def __init__(self, wanted: set[bytes]) -> None:
        self.codes = np.array(sorted(int.from_bytes(t, "big") for t in wanted), np.int64)
        self.known = np.zeros(1 << 24, bool)
        self.known[self.codes] = True

    def fill(self, texts: Sequence[bytes]) -> None:
        found = [np.empty(0, np.int64)]
        for text in texts:
            raw = np.frombuffer(text.lower(), np.uint8).astype(np.int32)
            codes = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
            found.append(np.unique(codes[self.known[codes]]))
        rows = np.repeat(np.arange(-1, len(texts)), [len(f) for f in found])
        codes = np.concatenate(found)
        order = np.argsort(codes, kind="stable")
        ends = np.searchsorted(codes[order], self.codes, "right")
        self.postings = dict(zip(self.codes.tolist(), np.split(rows[order], ends[:-1]), strict=True))
        self.all = np.arange(len(texts))

    def candidates(self, query: list[Clause]) -> np.ndarray:
        rows = self.all
        for clause in query:
            either = np.empty(0, np.int64)
            for trigrams in clause:
                both = rows
                for t in trigrams:
                    both = np.intersect1d(both, self.postings[int.from_bytes(t, "big")], assume_unique=True)
                either = np.union1d(either, both)
            rows = either
        return rows


def find_secrets(docs: DataFrame, rules: Sequence[Rule], text: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out``: the spans of all rules in each text, by start, then in the order of ``rules``.

    Spans count code points, end exclusive, and those of one rule don't
    overlap.  NULL counts as an empty text and gives an empty list.  Rows are
    judged one by one, so repeated rows give equal results.  An existing
    column named ``out`` is replaced.
    """
    rules = tuple(rules)

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compiled = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for r in rules]
        queries = [trigram_query(r.pattern) for r in rules]
        index = TrigramIndex({t for query in queries for clause in query for option in clause for t in option})
        for batch in batches:
            texts = batch.fillna("").tolist()
            index.fill([t.encode() for t in texts])
            spans: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
            for k, (rule, query, expression) in enumerate(zip(rules, queries, compiled, strict=True)):
                for row in index.candidates(query):
                    for m in expression.finditer(texts[row]):
                        if len(m[rule.group]) >= rule.least:
                            spans[row].append((m.start(), k, rule.kind, m.end()))
            yield pd.Series([[{"kind": kind, "start": a, "end": b} for a, _, kind, b in sorted(s)] for s in spans])

    return docs.withColumn(out, scan(F.col(text)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base kinds, and all spans."""
    found = find_secrets(documents(spark, data_dir).select("doc_id", "text"), BASE_RULES + MORE_RULES)
    base_kinds = [r.kind for r in BASE_RULES]
    spans = F.col("secrets")
    return found.select(
        "doc_id",
        *[count_of(spans, kind).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(span_list(F.filter(spans, lambda s: s["kind"].isin(base_kinds))), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )
