import random
import re
from collections import Counter

from eventide.llm import decontaminate


def test_passages_with_substituted_words(spark):
    """Made-up items are planted whole, in part, and with substituted words."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    items = {i: rng.choices(words, k=rng.randrange(15, 50)) for i in range(20)}
    docs, want = [], set()
    for doc in range(300):
        text = rng.choices(words, k=rng.randrange(0, 300))
        if doc % 3 == 0:
            item = doc // 3 % 20
            passage = list(items[item])
            for k in rng.sample(range(len(passage)), 2 * (doc % 2)):
                passage[k] = "other"
            passage = passage[:max(15, len(passage) // 2)] if doc % 5 == 0 else passage
            text[len(text) // 2:len(text) // 2] = passage
            want.add((doc, item))
        docs.append((doc, " ".join(text).upper(), 7))
    docs += [(1000, None, 7), (1001, "", 7), (None, " ".join(items[0]), 7), (1002, "  " + "\t".join(items[3]), 7)]
    want.add((1002, 3))
    benchmark = [(i, " ".join(t), 1) for i, t in items.items()] + [(90, None, 1), (91, "", 1), (92, "two words", 1)]
    found = decontaminate.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string, item_id int").repartition(3),
        spark.createDataFrame(benchmark, "item_id long, text string, seed int"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_plan_has_no_python(spark, data_root, capsys):
    decontaminate.leaked_documents(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contaminated(docs, items).count() == 0


def test_every_alignment_compared(spark, data_root):
    """All documents and items laid against each other at every shift."""
    folder = f"{data_root}/sf0.01"
    docs, items = ([(i, [hash(w) for w in re.findall(r"[^ \t-\r]+", (t or "").lower())]) for i, t in map(tuple, spark.read.parquet(
        f"{folder}/{table}.parquet").select(key, "text").collect())] for table, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = {(r.doc_id, r.item_id): r.shared_words for r in decontaminate.leaked_documents(spark, folder).collect()}
    want = {}
    for item, passage in items:
        places = {}
        for k, w in enumerate(passage):
            places.setdefault(w, []).append(k)
        for doc, text in docs:
            shifts = Counter(i - k for i, w in enumerate(text) for k in places.get(w, ()))
            if shifts and (most := max(shifts.values())) >= min(12, 0.8 * len(passage)):
                want[doc, item] = most
    assert found == want != {}


def test_one_word_over_and_over(spark):
    docs = spark.createDataFrame([(1, "same " * 200_000), (1, "same " * 200_000), (2, "other " * 50)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "same " * 40)], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.contaminated(docs, items).collect()] == [(1, 1, 40, 40)]
