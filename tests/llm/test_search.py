"""Ranked search against a plain scorer."""

import math
import random
import re
from collections import Counter

from loglens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    """``{item_id: [(doc_id, score)]}`` by scoring every document for every item."""
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs if words(text)]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(words(text))
    found = {}
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t]
            )
            if score:
                scored.append((-score, doc_id is None, doc_id))
        if scored:
            found[item_id] = [(doc_id, -score) for score, _, doc_id in sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:k]]
    return found


def test_equals_a_plain_scorer(spark, monkeypatch):
    draw = random.Random(4)
    vocabulary = ["one", "Two", "é", "É", "3x", "a-b", "日志", "rare1", "rare2", "\x7fz", "_"] + [f"w{i}" for i in range(30)]

    def text(n):
        return " ".join(draw.choice(vocabulary) for _ in range(n))

    docs = [(i, text(draw.randrange(1, 40))) for i in range(150)]
    docs += [(500, None), (501, ""), (502, "--"), (None, docs[0][1]), (3, docs[3][1]), (503, "one " * 5000), *((600 + i, docs[7][1]) for i in range(30))]
    items = [(i, text(8)) for i in range(12)] + [(20, None), (21, "nowhere"), (None, "rare1"), (None, "rare2"), (1, "one")]
    want = plain_ranking(docs, items, 5)
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    for block, cells in [(search.BLOCK, search.CELLS), (40, 50)]:
        monkeypatch.setattr(search, "BLOCK", block)
        monkeypatch.setattr(search, "CELLS", cells)
        found = {}
        for row in search.best_documents(rows, asked, 5).orderBy("rank").collect():
            found.setdefault(row["item_id"], []).append((row["doc_id"], row["score"]))
            assert row["rank"] == len(found[row["item_id"]])
        assert found == want
    assert search.best_documents(rows.limit(0), asked).count() == search.best_documents(rows, asked.limit(0)).count() == 0
