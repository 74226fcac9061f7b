import random
import re

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import near


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def expected(rows, size):
    """Every pair compared; labels spread until nothing changes."""
    sets = {i: shingles(t, size) for i, t in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    moved = True
    while moved:
        moved = False
        for a, b in links:
            low = min(label[a], label[b])
            moved |= label[a] != label[b]
            label[a] = label[b] = low
    return sorted((i, len(s), label[i], label[i] == i) for i, s in sets.items())


def made_up_texts():
    """Groups of edited copies, chains of small edits, equal sets, short and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = ["", None, " \n ", "one", "One", "one two", "one two three", "É x", "é x", "x" * 50_000, "X" * 50_000]
    for edits in (1, 2, 4, 6, 8):
        base = rng.choices(vocabulary, k=200)
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(edits + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    base = rng.choices(vocabulary, k=150)
    for _ in range(30):
        base = list(base)
        base[rng.randrange(150)] = rng.choice(vocabulary)
        texts.append("  ".join(base).title())
    texts += [" ".join(rng.choices(vocabulary, k=60)) for _ in range(60)]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("words", [4, 5])
def test_components_equal_brute_force(spark, words):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, bands string, label int")
    assert sorted(map(tuple, near.near_duplicates(docs, words).collect())) == expected(rows, words)


def test_sketch_estimates_similarity():
    a = np.arange(1, 3001, dtype=np.uint64)
    sets = [a[:2000], a[500:2500], a[:1], a[:0]]
    table = near.sketch(near.mix(np.concatenate(sets)), np.cumsum([0, *map(len, sets)]))
    assert abs((table[0] == table[1]).mean() - 0.6) < 0.12
    assert (table[:3] != 2 ** 64 - 1).all() and (table[3] == 2 ** 64 - 1).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f")],
                                 "doc_id long, text string")
    got = sorted(map(tuple, near.near_duplicates(docs).collect()), key=str)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 2, None, True)]
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_equal_sets_have_equal_signatures_anywhere_in_a_slice(spark):
    texts = [t for i in range(20) for t in (f"other words {i} " * 9, "One text that comes back")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = near.sketches(docs, 4).where("doc_id % 2 = 1").select("sig0", "sig1", "n_shingles").distinct()
    assert found.count() == 1


def test_components_of_links_that_vary_when_computed_again(spark):
    """Each star of ten nodes gets another centre whenever its links are computed."""

    def star(batches):
        for batch in batches:
            for first in batch.column(0).to_pylist():
                centre = first * 10 + random.SystemRandom().randrange(10)
                others = [n for n in range(first * 10, first * 10 + 10) if n != centre]
                yield pa.RecordBatch.from_pydict({"a": [centre] * 9, "b": others})

    near.checkpoint_dir(spark)
    links = spark.range(20).mapInArrow(star, "a long, b long")
    assert sorted(map(tuple, near.components(links).collect())) == [(n, n // 10 * 10) for n in range(200)]
