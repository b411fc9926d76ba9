"""The corpus operators against brute-force versions on small rows.

All texts, credentials and personal data here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest

import corpus_pipeline
from loglens.llm import decontaminate, exact, jaccard, licenses, lines, mixing, personal_data, quality, repeats, secrets

SCHEMA = "doc_id long, text string, source string, n long, key string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows(odd):
    """Documents with nulls and repeated rows, plus made-up ones that nearly or wholly repeat others."""
    found = duckdb.sql(f"SELECT doc_id, text, source FROM '{odd}/documents.parquet' ORDER BY doc_id LIMIT 250").fetchall()
    found = list(dict((r[0], r) for r in found).values())
    text = " ".join(f"word{i}" for i in range(300))
    made = [None, "", " \n ", "one", "One", "a b c", "a  b\nc", text, text.replace("word7 ", "other "), text + " more", "x" * 900, "ab" * 300 + text]
    return [(*r, 1, "k") for r in found] + [(10_000 + i, t, None if i % 2 else "é", None, None) for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_trigram_queries():
    query = secrets.trigram_query(secrets.BASE_RULES[0].pattern)
    assert {min(o) for o in query[0]} and len(query) == 1 and frozenset({b"tok", b"oke", b"ken"}) in query[0]
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    with pytest.raises(ValueError):
        secrets.trigram_query("(?<=a)b")


def test_secrets_equal_a_plain_scan(spark):
    texts = [None, "", "TOKEN = 'abcdefgh1'", "token=secret:abcdefghij", "api_key: x", "AKIA" + "A1" * 8, "f" * 33 + "g" + "0" * 31, "é passwd=12345678"]
    found = secrets.find_secrets(spark.createDataFrame(enumerate(texts), "doc_id int, text string"), secrets.BASE_RULES)
    for r in found.collect():
        want = []
        for k, rule in enumerate(secrets.BASE_RULES):
            for m in re.finditer(rule.pattern, r["text"] or "", re.ASCII | (re.I if rule.any_case else 0)):
                if len(m[rule.group]) >= rule.least:
                    want.append((m.start(), k, rule.kind, m.end()))
        assert [(s["start"], s["kind"], s["end"]) for s in r["secrets"]] == [(a, k, b) for a, _, k, b in sorted(want)]
    assert sum(len(r["secrets"]) for r in found.collect()) == 4


def test_personal_data(spark):
    texts = [None, "", "mail a.b@example.com, call +1 (017) 555-7713", "1.2.3.256 and 10.0.0.1", "card 4111 1111 1111 1111", "4111111111111112"]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(enumerate(texts), "doc_id int, text string")))
    kinds = {i: [(s["kind"], texts[i][s["start"] : s["end"]]) for s in r["spans"]] for i, r in found.items()}
    assert kinds == {0: [], 1: [], 2: [("email", "a.b@example.com"), ("phone", "+1 (017) 555-7713")], 3: [("ip", "10.0.0.1")], 4: [("card", "4111 1111 1111 1111")], 5: []}


def test_quality_on_held_out_documents(spark, sf001):
    scores = by_id(quality.document_quality(spark, sf001))
    labels = dict(duckdb.sql(f"SELECT doc_id, quality FROM '{sf001}/labels.parquet'").fetchall())
    told = [(r["predicted"], labels[i]) for i, r in scores.items() if r["held_out"] and i in labels]
    assert sum(a == b for a, b in told) >= 0.9 * len(told) > 0


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mixed_documents(docs).collect()
    sizes = {r[0]: len(WORDS.findall(r[1] or "")) for r in rows}
    assert {r["doc_id"]: r["size"] for r in got} == sizes
    taken, targets = Counter(), {}
    source = {r[0]: r[2] for r in rows}
    for r in got:
        assert r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        targets[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - t) < 1 for s, t in targets.items())
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-3
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mixed_documents(docs).collect()))


def test_line_runs(spark):
    texts = ["a\nb\nc\nd", "x\nb\nc\ny", "b\nc", "a\nz", None, "", "q\nq\nq\nq", "b\nc\nd"]
    got = by_id(lines.delete_repeated_lines(spark.createDataFrame(enumerate(texts), "doc_id int, text string")))
    assert [got[i]["text"] for i in range(len(texts))] == ["a\nb\nc\nd", "x\ny", "", "a\nz", None, "", "q", ""]
    deeper = by_id(lines.delete_repeated_lines(spark.createDataFrame(enumerate(texts), "doc_id int, text string"), shortest=3))
    assert [deeper[i]["n_deleted"] for i in range(len(texts))] == [0, 0, 0, 0, 0, 0, 3, 3]


def test_long_lines_are_runs(spark):
    long, short = (" ".join(f"w{i}" for i in range(n)) for n in (50, 49))
    texts = [f"a\n{long}\nb\n{short}", f"c\n{long}\nd", f"e\n{short}\nf", long, f"{long} \ng"]
    got = by_id(lines.delete_repeated_lines(spark.createDataFrame(enumerate(texts), "doc_id int, text string")))
    assert [got[i]["text"] for i in range(len(texts))] == [texts[0], "c\nd", texts[2], "", texts[4]]
    assert [got[i]["n_deleted"] for i in range(len(texts))] == [0, 1, 0, 1, 0]


def test_benchmark_passages_equal_plain_search(spark, docs, rows, odd):
    items = duckdb.sql(f"SELECT item_id, text FROM '{odd}/benchmark.parquet'").fetchall() + [(-1, "Word5, WORD6 word7"), (-2, None), (-3, "ab" * 300 + "word0"), (None, "word20 word21"), (None, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontaminate.find_benchmark_passages(docs, benchmark))
    phrases = defaultdict(set)
    for item, text in items:
        own = decontaminate.words(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            phrases[tuple(own[i : i + size])].add(item)
    sizes = {len(p) for p in phrases}
    for doc_id, text, *_ in rows:
        own, hit, found = decontaminate.words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if names := phrases.get(tuple(own[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= names
        passages = got[doc_id]["passages"][0]
        assert {i for s in passages["spans"] for i in range(s["first"], s["end"])} == hit
        assert set(passages["items"]) == {str(item) for item in found if item is not None}
    clean = decontaminate.cut_benchmark_passages(docs, benchmark)
    assert all(not p["spans"] for r in decontaminate.find_benchmark_passages(clean.where("doc_id = 10007"), benchmark).collect() for p in r["passages"])


def test_benchmark_blocks_are_searched_one_by_one(spark, monkeypatch):
    items = [(i, " ".join(f"item{i}word{k}" for k in range(12))) for i in range(8)] + [(None, "no id")]
    texts = [None, "", "nothing", " and ".join(t for _, t in items), items[3][1], items[3][1]]
    docs = spark.createDataFrame([(None if i == 5 else i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    steps = []
    search, store = decontaminate.search_benchmark, decontaminate.stored
    monkeypatch.setattr(decontaminate, "search_benchmark", lambda own, text: steps.append(len(own)) or search(own, text))
    monkeypatch.setattr(decontaminate, "stored", lambda df, job: steps.append("stored") or store(df, job))
    got = decontaminate.find_benchmark_passages(docs, benchmark, phrase_words=50).collect()
    assert len(steps) > 3 and set(steps[1::2]) == {"stored"} and sum(steps[::2]) == len(items)
    found = {r["doc_id"]: sorted(i for p in r["passages"] for i in p["items"]) for r in got}
    assert found == {0: [], 1: [], 2: [], 3: list("01234567"), 4: ["3"], None: ["3"]}
    clean = by_id(decontaminate.cut_benchmark_passages(docs, benchmark))
    assert clean[3]["text"].split() == ["and"] * 8


def test_passages_are_cut_with_one_python_step_over_small_shards(spark, monkeypatch):
    item = " ".join(f"é{i}" for i in range(12))
    texts = [None, "", "some 😀 words", f"😀 before, {item}; after", item, f"{item} and {item}", "last " * 30 + item]
    want = [None, "", "some 😀 words", "😀 before, ; after", "", " and ", "last " * 30]
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", 20)
    docs = spark.createDataFrame(enumerate(texts), "doc_id int, text string").coalesce(1)
    clean = decontaminate.cut_benchmark_passages(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert clean._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {i: r["text"] for i, r in by_id(clean).items()} == dict(enumerate(want))


def test_copies_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    draw = random.Random(3)
    base = [f"w{i}" for i in range(400)]
    rows = [(200, " ".join(base))]
    for i in range(80):  # like the base text, but too far from one another
        own = base.copy()
        for at in draw.sample(range(4, 396), 6):
            own[at] = f"x{i}"
        rows.append((i, " ".join(own)))
    compared = []
    store = jaccard.stored

    def stored(df, job):
        found = store(df, job)
        compared.append(found.count() if job == "near_pairs" else 0)
        return found

    monkeypatch.setattr(jaccard, "stored", stored)
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r["component_id"] for r in got} == {0} and len(got) == 81
    assert sum(compared) < 5 * len(rows)


def test_near_duplicates_of_rows_that_share_an_id(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(100)) for w in ("a", "b"))
    rows = [(1, one), (1, other), (1, other), (2, one + " more"), (3, other + " more"), (4, "alone")]
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_near_duplicates_equal_all_pairs(docs, rows):
    got = by_id(jaccard.near_duplicates(docs, 4, 85))
    sets = {}
    for doc_id, text, *_ in rows:
        own = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(own[i : i + 4]) for i in range(max(1, len(own) - 3))} if own else set()
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            x, y = root(a), root(b)
            component[max(x, y)] = min(x, y)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(s), root(i)) for i, s in sets.items()}


def test_exact_copies(spark, tmp_path, docs, rows):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(WORDS.findall(text or ""))].append((-len(text or ""), doc_id))
    want = {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}

    def result(found):
        return {i: (r["keep_id"], r["group_size"], r["text_sha256"]) for i, r in by_id(found).items()}

    assert result(exact.document_copies(spark, str(tmp_path))) == want
    # With a digest that clashes, the full texts decide.
    from pyspark.sql import functions as F

    def clashing(text):
        return (F.length(text) % 5).cast("string")

    stream = exact.document_stream(spark, f"{tmp_path}/documents.parquet")
    state = exact.retain_best_copies(stream, f"{tmp_path}/state", clashing)
    assert result(exact.keep_best_copies(docs, state, clashing)) == want


def test_repeated_strings_equal_a_count_of_all(docs, rows):
    got = by_id(repeats.remove_repeats(docs))
    raw = {r[0]: (r[1] or "").encode() for r in rows}
    count = Counter(t[i : i + 200] for t in raw.values() for i in range(len(t) - 199))
    for doc_id, text in raw.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        r = got[doc_id]
        assert (r["n_bytes"], r["n_removed"], r["kept_sha256"]) == (len(text), sum(gone), hashlib.sha256(kept).hexdigest())
        assert r["n_spans"] == len(re.findall(b"\1+", bytes(gone)))


def test_licenses(spark):
    noise = " ".join(f"w{i}" for i in range(90))
    texts = [None, "", noise, f"{noise} Released under the MIT License. {noise}", f"This work is licensed under the GNU General Public License, version 3. {noise}", "mit license"]
    got = licenses.find_licenses(spark.createDataFrame(enumerate(texts), "doc_id int, text string")).collect()
    assert {(r["doc_id"], r["license"], r["first_word"]) for r in got} == {(3, "MIT", 90), (4, "GPL-3.0", 0)}


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (jaccard.near_duplicates(none), repeats.remove_repeats(none), mixing.mixed_documents(none), lines.delete_repeated_lines(none), personal_data.find_personal_data(none), licenses.find_licenses(none), decontaminate.find_benchmark_passages(none, benchmark), secrets.find_secrets(none, secrets.BASE_RULES)):
        assert found.count() == 0


def test_pipeline(spark, sf0001):
    mix = corpus_pipeline.run(spark, sf0001)
    ids = [r["doc_id"] for r in mix.collect()]
    assert len(ids) == len(set(ids)) and len(ids) > 50


def test_texts_of_pairs_are_compared_in_small_batches(spark, monkeypatch):
    sizes = {}

    def stored(df, job):
        sizes[job] = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        return store(df, job)

    store = jaccard.stored
    monkeypatch.setattr(jaccard, "stored", stored)
    jaccard.near_duplicates(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f g")], "doc_id long, text string"))
    assert sizes["band_links"] == str(4 << 20)
