import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from eventide.llm import lm


def words(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def test_counts_and_base_score(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held[i] for w in words(t))
    total, types = sum(counts.values()), len(counts)
    rows = lm.document_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = words(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), total)
        assert r.n_known == sum(w in counts for w in own)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in own)
        assert r.base_score == pytest.approx(base)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_seen_pairs_score_higher(spark):
    """Made-up texts: of two orders of the same words, the one seen in training is likelier."""
    texts = ["red green blue"] * 20 + ["blue red", "green", None, ""]
    probes = {100: "red green blue", 101: "green red blue", 102: "RED\tgreen\nblue ", 103: None}
    docs = spark.createDataFrame([*enumerate(texts), *probes.items()], "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm.score_texts(docs, docs.doc_id < 100).collect()}
    assert len(score) == len(texts) + len(probes) and max(score.values()) < 0
    assert score[100] == score[102] > score[101]


def test_every_word_is_a_context_of_its_own(spark, monkeypatch):
    """Made-up texts: scores are the same whether words count as frequent or rare, and
    however many tasks share the work."""
    texts = [f"the {a} {b} the end {a} {b} w{i}" for i, (a, b) in enumerate([("red", "fox"), ("blue", "whale")] * 20)]
    texts += ["the red fox", "the red whale", "new blue whale", "new words only", "", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = []
    for share, size in ((1e-5, 1_000_000), (0.05, 40), (1.0, 40)):
        monkeypatch.setattr(lm, "FREQUENT", share)
        monkeypatch.setattr(lm, "TOKENS_IN_A_TASK", size)
        found.append({r.doc_id: tuple(r)[1:] for r in lm.score_texts(docs, docs.doc_id < 40).collect()})
    for other in found[1:]:
        assert other.keys() == found[0].keys()
        for doc_id, row in other.items():
            assert row == pytest.approx(found[0][doc_id])
    assert found[2][40][-1] > found[2][41][-1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert lm.score_texts(docs.limit(0), docs.doc_id > 0).count() == 0
    untrained = {r.doc_id: (r.n_tokens, r.n_known) for r in lm.score_texts(docs, docs.doc_id < 0).collect()}
    assert untrained == {1: (3, 0), 2: (1, 0)}


def test_scores_equal_counts_kept_in_dictionaries(spark, monkeypatch):
    """The whole model worked out from plain counters; several slices and tasks share the work."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=rng.choice([0, 3, 40, 200]))) for i in range(60)}
    texts |= {60: None, 61: texts[5], 62: "w0 " * 30_000, 63: "unheard w0 w1"}
    train = [i for i in texts if i < 50]
    pairs = {i: Counter(zip(words(t), [None, *words(t)])) for i, t in texts.items()}
    word = Counter(w for i in train for w in words(texts[i]))
    pair = sum((pairs[i] for i in train), Counter())
    total, types = sum(word.values()), len(word)
    cells = Counter()
    for i in train:
        for (w, c), n in pairs[i].items():
            others = max(word[c] - n, 0)
            sizes = [round(-lm.GRID * math.log2(p)) + 1 if p > 0 else 0
                     for p in ((pair[w, c] - n) / max(others, 1), (word[w] - n) / total)]
            cells[others.bit_length() << 40 | sizes[0] << 20 | sizes[1]] += n
    weights = lm.learn_weights(np.array(list(cells)), np.array(list(cells.values()), float), types)
    want = {i: sum(n * math.log10(weights[word[c].bit_length()] @ [
        pair[w, c] / max(word[c], 1), word[w] / total, 1 / (types + 1)]) for (w, c), n in found.items())
        for i, found in pairs.items()}
    monkeypatch.setattr(lm, "TOKENS_IN_A_TASK", 1000)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id int, text string, slice int, row string").repartition(3)
    rows = lm.score_texts(docs, docs.doc_id < 50).collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx(want, rel=1e-5)
