from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from eventide.llm import exact


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[exact.normal_bytes(text)].append(doc_id)
    return sorted((d, max(ids), len(ids), d == max(ids), sha256(text).hexdigest())
                  for text, ids in groups.items() for d in ids)


@pytest.mark.parametrize("capacity", [None, 3, 1000])
def test_copies(spark, capacity):
    # Made-up texts: many copies of one, case variants, nulls, long texts, a repeated row.
    rows = [(i, "Hot Text" if i % 3 else "hot text") for i in range(300)]
    rows += [(1000 + i, f"text {i // 2}") for i in range(200)]
    rows += [(2000, None), (2001, ""), (2002, "É"), (2003, "é"), (2004, "x" * 100_000), (2005, "X" * 100_000), (2005, "X" * 100_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, key int").repartition(5)
    assert sorted(map(tuple, exact.exact_duplicates(docs, capacity).collect())) == expected(rows)


def test_equal_hashes_do_not_make_texts_equal(spark):
    # Made-up texts. The chains alone tell texts of one hash apart, also across pages.
    chain = []
    assert [exact.link_in_chain(chain, t)[::2] for t in (b"a", b"b", b"a")] == [(0, True), (1, True), (0, False)]
    rows = [(7, p, 5, link, first) for p, texts in enumerate([b"ab", b"ba", b"ca"]) for link, first in
            enumerate(texts[i:i + 1] for i in range(2))]
    index = spark.createDataFrame(rows, "bucket int, page int, key long, link int, first binary")
    found = {(r.page, r.link): r.joint for r in exact.match_pages(index).collect()}
    assert found == {(0, 0): 0, (0, 1): 1, (1, 0): 1, (1, 1): 0, (2, 0): 2, (2, 1): 0}


def test_directory_splits_and_pages():
    bucket, pages = exact.build_directory(np.array([1, 1, 0, 2, 50, 0, 3, 3]), 4)
    assert bucket.tolist() == [0, 0, 0, 0, 1, 2, 3, 4]
    assert pages.tolist() == [1, 13, 1, 1, 1]


def test_empty_table(spark):
    assert exact.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
