"""Ranked documents against a plain ranking, on small texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from wattmesh.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _plain(docs, items, k):
    held = [(i, Counter(_terms(text))) for i, text, *_ in docs]
    lengths = [sum(c.values()) for _, c in held]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    holding = Counter(t for _, c in held for t in c)
    found = []
    for item, text in {(item, text) for item, text, *_ in items}:
        scores = []
        for (i, own), length in zip(held, lengths):
            m = 75 + 25 * length * n // total if total else 0
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                        for t, times in Counter(_terms(text)).items() if t in own)
            if score:
                scores.append((-score, math.inf if i is None else i, i))
        found += [(item, rank, i, -cost) for rank, (cost, _, i) in enumerate(sorted(scores, key=lambda s: s[:2])[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def tables():
    rnd = random.Random(8)
    words = ["the", "of", "Åse", "ÅSE", "don't", "x-1", "日本", *(f"w{i}" for i in range(150))]
    weights = [60, 40, *[3] * 5, *[1] * 150]
    docs = [(i, " ".join(rnd.choices(words, weights, k=rnd.choice([1, 5, 40, 200]))), 0, "clash") for i in range(400)]
    docs += [(400 + i, docs[3][1], 1, "clash") for i in range(50)]
    docs += [(500, None, 0, None), (501, "", 0, None), (502, "...", 0, None), (None, docs[3][1], 0, None), (503, "the " * 30_000, 0, None),
             (3, docs[3][1], 0, "clash")]
    items = [(i, " ".join(rnd.choices(words, k=rnd.choice([1, 6, 30, 200])))) for i in range(25)]
    items += [(30, None), (31, ""), (32, "of OF of of w3"), (33, "unknown"), (34, items[2][1]), items[5], (None, "w7 w8")]
    return docs, items


@pytest.mark.parametrize(("block", "one_pass"), [(8 << 20, 2 << 20), (3000, 900)])
def test_equals_a_plain_ranking(spark, tables, monkeypatch, block, one_pass):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "PASS_BYTES", one_pass)
    docs, items = tables
    found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string, score int, item_id string").repartition(3),
                                          spark.createDataFrame(items, "item_id long, text string"), k=7)
    expected = _plain(docs, items, 7)
    assert len(expected) > 100 and sorted(map(tuple, found.collect()), key=str) == expected


def test_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(rows, schema) for rows, schema in
                   zip(tables, ("doc_id long, text string, score int, item_id string", "item_id long, text string")))
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
