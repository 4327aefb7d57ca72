"""Periodic runs and ranked search against brute force, language on held-out rows, with odd rows that the tests make up."""

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kassaflow.llm import language, periodic_runs, ranked_search

ODD = ["", None, " \n\t ", "one", "É é É é É é É é É é É é", "a\x0bb A\x0bb " * 9, "same\x1c " * 3000, "a b c d e f g " * 2000 + "a b"]


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - period]:
                j += 1
            if j - i + period >= max(12, 2 * period):
                found.setdefault((i - period, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs(spark):
    rng = random.Random(1)
    texts = []
    for k in range(400):
        words = rng.choices("ab" if k % 3 else "abcdefgh", k=rng.randint(0, 60))
        start = rng.randint(0, len(words))
        period = rng.randint(1, 9)
        words = words[:start] + (words[start:][:period] * rng.randint(1, 8)) + rng.choices("ab", k=rng.randint(0, 9))
        texts.append(" ".join(words * rng.choice((1, 1, 2, 3))))
    texts += ODD[:-2]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, id string, runs int")
    for r in periodic_runs.find_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        assert list(map(tuple, r.runs)) == runs_of(words), texts[r.doc_id]
        gone = {i for start, length, period in r.runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_long_periodic_texts_take_one_pass(spark):
    docs = spark.createDataFrame([(1, "w " * 300_000), (2, ("a " * 20_000 + "b ") * 10), (2, "w " * 300_000)], "doc_id int, text string")
    found = sorted((r.doc_id, len(r.runs), tuple(r.runs[0]), len(r.collapsed)) for r in periodic_runs.find_runs(docs).collect())
    # of the second kind, all but one a of each row of them is gone, and the rows after the first wholly
    assert found == [(1, 1, (0, 300_000, 1), 1), (2, 1, (0, 300_000, 1), 1), (2, 11, (0, 20_000, 1), 3)]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, k):
    held = [(key, terms_of(text)) for key, text in docs if key is not None]
    n, total = sum(1 for _, t in held if t), sum(sum(t.values()) for _, t in held)
    df = Counter(term for _, t in held for term in t)
    for item, text in items:
        scores = []
        for key, t in held:
            m = 75 + 25 * sum(t.values()) * n // total
            score = sum(c * math.floor(1000 * math.log((2 * n + 2) / (2 * df[x] + 1))) * (10**9 * t[x] // (1000 * t[x] + 12 * m)) for x, c in terms_of(text).items() if x in t)
            scores += [(-score, key)] * (score > 0)
        yield from ((item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:k]))


@pytest.mark.parametrize("block, cells, step", [(1_000, 1 << 22, 16), (7, 300, 1)])
def test_ranked_search(spark, monkeypatch, block, cells, step):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "STEP", step)
    rng = random.Random(2)
    word = lambda: rng.choice("aé") + str(min(int(rng.paretovariate(0.7)), 60))
    docs = [(i, " ".join(word() for _ in range(rng.randint(1, 40))).upper()) for i in range(300)]
    docs += [(400 + i, docs[i][1]) for i in range(40)] + list(zip(range(500, 520), ODD)) + [(None, "a1 a2")]  # copies tie
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 9)))) for i in range(20)] + [(30, None), (31, "?!"), (32, "nowhere"), (33, "one one a1")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, id int").repartition(3)
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id int, text string"), k=15)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, 15))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == ranked_search.search(docs, items.limit(0)).count() == 0


def test_language_of_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null").select((F.col("lang") == F.col("lang_pred")).alias("right")).collect()
    assert len(rows) > 2000 and sum(r.right for r in rows) >= 0.995 * len(rows)


def test_language_of_odd_texts(spark):
    known = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "fr"), (4, "le chat", None), (5, "12 %", "xx"), (None, "the end", "en"), (1, "the cat and the dog", "en")]
    profiles = language.learn(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert profiles.languages == ["de", "en"]
    texts = [None, "", "12 + 3?", "THE", "Katze", "漢字 🙂", "the dog " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, Language string")
    found = {r.doc_id: (r.language, r.language_score) for r in language.detect(docs, profiles).collect()}
    assert [found[i][0] for i in (0, 1, 2, 3, 4, 6)] == ["und", "und", "und", "en", "de", "en"]
    assert found[0][1] == found[2][1] == found[5][1] == 0 and 0 < found[6][1] <= 1 and found[5][0] != "und"
    nothing = language.learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.language for r in language.detect(docs, nothing).collect()} == {"und"}
