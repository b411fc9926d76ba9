"""The backoff language model against a plain recursive one."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.llm import katz


def plain_model(texts, order):
    """``probability(context, word)`` of a model of the token lists ``texts``, and its single-word counts."""
    grams = [Counter() for _ in range(order)]
    for tokens in texts:
        padded = ["<"] * (order - 1) + tokens
        for i in range(order - 1, len(padded)):
            for n in range(order):
                grams[n][tuple(padded[i - n : i + 1])] += 1
    discounts = []
    for counts in grams:
        times = Counter(counts.values())
        discounts.append(katz.discounted_counts([len(counts), *(times[r] for r in range(1, katz.HISTOGRAM))]))

    def kept(gram):
        rare, off = discounts[len(gram) - 1]
        n = grams[len(gram) - 1][gram]
        return rare[n] if n <= katz.RARE else n - off

    after = {}
    for counts in grams:
        for gram in counts:
            after.setdefault(gram[:-1], []).append(gram)

    def probability(context, word):
        gram = (*context, word)
        seen = after.get(context, [])
        total = sum(grams[len(gram) - 1][g] for g in seen)
        if gram in seen:
            return kept(gram) / total
        left = 1 - sum(kept(g) for g in seen) / total if seen else 1
        if not context:
            return left
        shorter = sum(probability(context[1:], g[-1]) for g in seen)
        return left / (1 - shorter) * probability(context[1:], word)

    return probability, grams[0]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_recursive_model(spark, monkeypatch, order):
    monkeypatch.setattr(katz, "BUCKET", 100)
    draw = random.Random(order)
    texts = [" ".join(draw.choice("aabbcdEefghij") for _ in range(draw.randrange(12))) for _ in range(60)]
    texts += [None, "", " \n", texts[3], texts[3], "never seen words a", "long " * 3000]
    rows = [(None if i == 5 else i, i % 4 != 1, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, use boolean, text string, score string").repartition(3)
    tokens = [[*(text or "").lower().replace("\n", " ").split(" "), "."] for text in texts]
    tokens = [[t for t in found if t] for found in tokens]
    probability, single = plain_model([t for t, row in zip(tokens, rows) if row[1]], order)
    vocabulary = [gram[0] for gram in single]
    for context in [("a",), ("b", "a"), ("<",), ("never",)]:
        assert sum(probability(context[: order - 1], word) for word in [*vocabulary, "unknown"]) == pytest.approx(1)
    n, v = sum(single.values()), len(single)

    found = {row["doc_id"]: row for row in katz.score_texts(docs, F.col("use"), order).collect()}
    assert len(found) == len(rows)
    for (doc_id, use, _, _), text in zip(rows, tokens):
        row = found[doc_id]
        padded = ["<"] * (order - 1) + text
        want = sum(math.log10(probability(tuple(padded[i : i + order - 1]), word)) for i, word in enumerate(text))
        assert row["score"] == pytest.approx(want)
        assert row["base_score"] == pytest.approx(sum(math.log10((single[t,] + 1) / (n + v + 1)) for t in text))
        assert (row["learned"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (use, len(text), sum((t,) in single for t in text), n)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [row["score"] for row in katz.score_texts(docs, F.lit(None).cast("boolean")).collect()] == [0, 0]
    assert katz.score_texts(docs.limit(0), F.lit(True)).count() == 0
