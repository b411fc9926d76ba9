"""Personal data found by labelers whose reliabilities are learned without labels.

Expressions propose candidate spans.  Three labelers vote on each one: the
format, a gazetteer and the words before it.  Expectation maximisation over
the votes of the whole corpus estimates how reliable each labeler is, and its
posteriors train a logistic span classifier.  Candidates differ only in a few
discrete traits, so both fits need no more than the number of candidates with
each combination of traits, a table whose size doesn't depend on the corpus.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import count_of, documents, span_list, stored

BASE_KINDS = ("email", "ip", "card", "phone")

# Candidates that only the classifier can confirm.
MORE_KINDS = ("local_phone", "social_security", "iban")
KINDS = BASE_KINDS + MORE_KINDS

PATTERNS = {
    # Possessive: the class holds no "@", so giving characters back can't help.
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![\w+)-])\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![\w-])",
    "social_security": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
}
# A text without this character holds no span of the kind.
NEEDS = {"email": "@", "phone": "+"}

# Gazetteers: common top-level domains, prefixes of card issuers, first digits of
# dialling codes in use and countries with IBANs.
TOP_DOMAINS = frozenset("com org net edu gov info biz io de fr es it uk nl ch at pl se eu us ca au jp cn br in".split())
CARD_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65", "35")
IBAN_COUNTRIES = frozenset("AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split())

# Words before a span that speak for its kind.
CUES = {
    "email": r"mail|contact|write to|from|reach",
    "ip": r"\bip\b|address|host|server|from",
    "card": r"card|visa|master|amex|pay|credit|debit",
    "phone": r"phone|call|tel|mobile|fax|contact",
    "local_phone": r"phone|call|tel|mobile|fax|contact",
    "social_security": r"ssn|social security|insurance",
    "iban": r"iban|account|bank|transfer",
}
CUE_WINDOW = 40  # characters before a span that may hold a cue

ABSTAIN, YES, NO = 0, 1, 2
LABELERS = ("format_vote", "gazetteer_vote", "context_vote")
TRAITS = ("kind", *LABELERS, "apart")
CANDIDATES = (
    "array<struct<kind:string,start:int,end:int,format_vote:int,gazetteer_vote:int,context_vote:int,apart:int>>"
)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        return all(len(p := part.lstrip("0")) < 3 or len(p) == 3 and p <= "255" for part in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 8 <= len(digits) <= 15


def _format_vote(kind: str, found: str) -> int:
    if kind == "iban":
        moved = found.replace(" ", "")
        number = "".join(str(int(c, 36)) for c in moved[4:] + moved[:4])
        return YES if int(number) % 97 == 1 else NO
    if kind == "social_security":
        return NO if found[:3] in ("000", "666") or found[0] == "9" or found[4:6] == "00" else YES
    if kind == "email":
        return YES if re.fullmatch(r"[A-Za-z0-9][\w.%+-]*@[\w.-]*\.[A-Za-z]{2,}", found) else NO
    if kind == "ip":
        return NO if re.search(r"(?:^|\.)0[0-9]", found) else YES
    return ABSTAIN if kind == "local_phone" else YES


def _gazetteer_vote(kind: str, found: str) -> int:
    if kind == "email":
        return YES if found.rpartition(".")[2].lower() in TOP_DOMAINS else NO
    if kind == "card":
        return YES if found.startswith(CARD_ISSUERS) else NO
    if kind == "iban":
        return YES if found[:2] in IBAN_COUNTRIES else NO
    if kind == "phone":
        return NO if found[1] == "0" else YES
    return ABSTAIN


def candidate_spans(text: str | None) -> list[dict]:
    """Candidates of one text by kind, then start, with the labelers' votes.

    Base kinds are leftmost non-overlapping matches that pass their checks.
    Other kinds leave out what overlaps a base span.
    """
    found: list[dict] = []
    for kind, pattern in EXPRESSIONS.items():
        if not text or NEEDS.get(kind, "") not in text:
            continue
        base = [(s["start"], s["end"]) for s in found if s["kind"] in BASE_KINDS] if kind in MORE_KINDS else []
        for m in pattern.finditer(text):
            a, b = m.span()
            if not _valid(kind, m[0]) or any(a < end and start < b for start, end in base):
                continue
            cue = CUE_EXPRESSIONS[kind].search(text, max(0, a - CUE_WINDOW), a)
            apart = not (text[a - 1 : a].isalnum() or text[b : b + 1].isalnum())
            votes = (_format_vote(kind, m[0]), _gazetteer_vote(kind, m[0]), YES if cue else ABSTAIN)
            found.append({"kind": kind, "start": a, "end": b, **dict(zip(LABELERS, votes, strict=True)), "apart": int(apart)})
    return found


EXPRESSIONS = {kind: re.compile(PATTERNS[kind], re.ASCII) for kind in KINDS}
CUE_EXPRESSIONS = {kind: re.compile(cue, re.ASCII | re.IGNORECASE) for kind, cue in CUES.items()}


def labeler_posteriors(votes: np.ndarray, kinds: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each combination of votes marks personal data, by expectation maximisation.

    Every labeler has one chance of each vote given the truth, every kind one
    share of true candidates.  The start trusts the majority of the votes.
    """
    p = 0.5 + 0.4 * np.clip((votes == YES).sum(1) - (votes == NO).sum(1), -1, 1)
    for _ in range(rounds):
        odds = np.zeros(len(n))
        for truth, weight in ((1, n * p), (-1, n * (1 - p))):
            share = np.bincount(kinds, weight, len(KINDS)) + 1
            odds += truth * np.log(share[kinds])
            for column in votes.T:
                chance = np.bincount(column, weight, 3) + 1
                odds += truth * np.log(chance[column] / chance.sum())
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def _inputs(traits: pd.DataFrame) -> np.ndarray:
    columns = [np.ones(len(traits)), traits["apart"]]
    columns += [traits["kind"] == kind for kind in KINDS]
    columns += [traits[labeler] == vote for labeler in LABELERS for vote in (YES, NO)]
    return np.column_stack([np.asarray(c, float) for c in columns])


def classifier(traits: pd.DataFrame) -> np.ndarray:
    """The span classifier's score of each row of ``traits`` (with ``n``, how many candidates have them)."""
    kinds = traits["kind"].map(KINDS.index).to_numpy(int)
    n = traits["n"].to_numpy(float)
    target = labeler_posteriors(traits[list(LABELERS)].to_numpy(int), kinds, n)
    x, weights = _inputs(traits), np.zeros(2 + len(KINDS) + 2 * len(LABELERS))
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (target - p)) - weights
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """``(doc_id, spans)``: personal data of every row by kind, then start.

    Spans of the base kinds always stay; others need a classifier score of
    ``least``.  NULL and empty texts have no spans, repeated rows equal ones,
    and other columns of ``docs`` are ignored.
    """

    @F.pandas_udf(CANDIDATES)
    def candidates(texts: pd.Series) -> pd.Series:
        return pd.Series([candidate_spans(t) for t in texts], dtype=object)

    found = stored(docs.select(F.col(doc_id).alias("doc_id"), candidates(F.col(text)).alias("spans")), "personal_data")
    traits = found.select(F.inline("spans")).groupBy(*TRAITS).agg(F.count("*").alias("n")).orderBy(*TRAITS).toPandas()
    chosen = traits[classifier(traits) >= least] if len(traits) else traits
    wanted = [":".join(map(str, row)) for row in chosen[list(TRAITS)].itertuples(index=False)]

    def stays(span: Column) -> Column:
        return span["kind"].isin(*BASE_KINDS) | F.concat_ws(":", *[span[t] for t in TRAITS]).isin(wanted)

    kept = F.transform(F.filter("spans", stays), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", kept.alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base kinds, and all spans."""
    spans = F.col("spans")
    return find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *[count_of(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_list(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )
