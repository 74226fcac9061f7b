"""Search results against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm import search


def terms(text):
    return Counter(re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()))


def expected(docs, items, count=20):
    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    n, words = len(held), sum(sum(c.values()) for _, c in held)
    documents = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in documents.items()}
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n // words
            scores.append((-sum(k * weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                                for t, k in terms(text).items() if t in c), i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0])[:count])]
    return sorted(out)


def made_up_rows(seed, docs, items):
    """Texts over a vocabulary with very frequent and very rare words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    rows = [(i, text(rng.choice([0, 1, 5, 30, 200]))) for i in range(docs)]
    rows += [(docs, None), (docs + 1, " .,; "), (docs + 2, "É x'W1 é"), (docs + 3, "w0 " * 60_000),
             (docs + 4, "tie w7"), (docs + 5, "W7-tie"), (docs + 6, "w7 TIE")]
    return rows, [(i, text(rng.choice([1, 4, 40]))) for i in range(items)] + [
        (items, "tie w7 tie"), (items + 1, "unheard of"), (items + 2, ""), (items + 3, None), (items + 4, "é")]


@pytest.mark.parametrize("segment", [2_000, 8 << 20])
def test_equals_brute_force(spark, segment, monkeypatch):
    docs, items = made_up_rows(3, 700, 30)
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id int, text string, score int, ids string")
    queries = spark.createDataFrame([(str(i), t, 1) for i, t in items], "item_id string, text string, rank int")
    monkeypatch.setattr(search, "SEGMENT_BYTES", segment)
    found = sorted((int(i), *rest) for i, *rest in search.search(frame, queries).collect())
    assert found == expected(docs, items)


def test_queries_in_blocks(spark, monkeypatch):
    docs, items = made_up_rows(4, 200, 20)
    blocks = list(search.query_terms(spark.createDataFrame(items, "item_id long, text string"), 200))
    assert len(blocks) > 3 and sum(len(b[0]) for b in blocks) == len({i for i, t in items if t is not None})


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a"), (6, "c"), (6, "b")], "item_id long, text string")
    found = search.search(docs, items).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in found) == [(5, 1, 1), (5, 2, 1), (6, 1, 2), (6, 2, 1), (6, 3, 1)]
    assert search.search(docs.limit(0), items).count() == 0 == search.search(docs, items.limit(0)).count()


def test_segment_search_keeps_the_best():
    """Whatever the mix of short and long lists, the best documents come through with whole scores."""
    rng = np.random.default_rng(1)
    for _ in range(200):
        size = int(rng.integers(1, 300))
        lists = []
        for _ in range(int(rng.integers(1, 12))):
            docs = np.flatnonzero(rng.random(size) < rng.choice([0.02, 0.3, 0.9]))
            if len(docs):
                lists.append((docs, rng.integers(1, rng.choice([5, 1000]), len(docs))))
        total = np.zeros(size, np.int64)
        for docs, gains in lists:
            total[docs] += gains
        at, scores = search.best_in_segment(lists, size, 7, 1)
        assert (total[at] == scores).all() and len(set(at.tolist())) == len(at)
        best = np.lexsort((np.arange(size), -total))[:7]
        assert set(best[total[best] > 0].tolist()) <= set(at.tolist())
