"""Ranked lexical search: the best documents for each of a set of queries.

Documents are indexed in segments that hold the postings of the query terms. In each
segment the short postings lists of a query are added up term at a time. Their sums then
act as one more list with a bound, next to the long lists, in a document-at-a-time
search: lists whose bounds together cannot reach the best scores so far bring up no
documents, and a document is dropped as soon as the lists left cannot lift it there.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from eventide.llm.batches import SPACE_AND_PUNCTUATION, Words, slices
from eventide.session import checkpoint_dir, ship_package
from eventide.sources.tables import table_path

SEGMENT_BYTES = 8 << 20
QUERY_BYTES = 8 << 20
SHORT = 16  # a list is short if it holds at most one in so many documents of its segment


def term_hashes(texts: list) -> Words:
    return Words(pa.array(texts, pa.string()), SPACE_AND_PUNCTUATION)


def query_terms(items: DataFrame, bytes_at_once: int = QUERY_BYTES):
    """Yield (ids, terms, queries) for blocks of items with about so many bytes of text:
    the sorted term hashes of the block and, for each id, its terms' numbers and counts."""
    items = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / bytes_at_once)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        texts: dict = {}
        for item_id, text in rows:
            texts.setdefault(item_id, []).append(text)
        words = term_hashes([" ".join(t) for t in texts.values()])
        terms, at = np.unique(words.hashes, return_inverse=True)
        queries = [np.unique(at[a:b], return_counts=True) for a, b in zip(words.bounds, words.bounds[1:])]
        yield list(texts), terms, queries


def build_segments(docs: DataFrame, terms, path: str) -> None:
    """Write the index of ``docs`` for the broadcast ``terms``: for each segment the ids and
    lengths of its documents and, by term, the documents that hold it and how often."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def index(batches):
        for batch in batches:
            for part in slices(batch, "text", SEGMENT_BYTES):
                words = Words(part.column("text"), SPACE_AND_PUNCTUATION)
                at = np.searchsorted(terms.value, words.hashes)
                at[at == len(terms.value)] = 0
                asked = terms.value[at] == words.hashes
                pairs, times = np.unique(at[asked] * words.rows + words.doc[asked], return_counts=True)
                found, sizes = np.unique(pairs // words.rows, return_counts=True)
                row = {"lengths": words.counts.astype("<i8").tobytes(),
                       "documents": int((words.counts > 0).sum()), "words": int(words.counts.sum()),
                       "terms": found, "sizes": sizes,
                       "docs": (pairs % words.rows).astype("<i4").tobytes(), "times": times.astype("<i4").tobytes()}
                ids = pa.ListArray.from_arrays(pa.array([0, words.rows], pa.int32()), part.column("doc_id"))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([x]) for x in row.values())], ["ids", *row])

    docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        index, f"ids array<{kind}>, lengths binary, documents long, words long, terms array<long>, sizes array<long>, "
               "docs binary, times binary").write.parquet(path)


def gain(lists: list, candidates: np.ndarray, scores: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Add up ``lists`` (bound, docs, gains) for ``candidates``, highest bounds first, and drop
    those that cannot reach ``least``."""
    left = sum(bound for bound, _, _ in lists)
    for bound, docs, gains in lists:
        alive = scores + left >= least
        if not alive.all():
            candidates, scores = candidates[alive], scores[alive]
        if not len(candidates):
            break
        at = np.searchsorted(docs, candidates)
        at[at == len(docs)] = 0
        scores = scores + np.where(docs[at] == candidates, gains[at], 0)
        left -= bound
    alive = scores >= least
    return candidates[alive], scores[alive]


def best_in_segment(lists: list, size: int, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (numbers below ``size``) and scores that may be among the best ``count``,
    none of them below ``least``. ``lists`` holds (docs, gains) of the query's terms."""
    sums, long = np.zeros(size, np.int64), []
    for docs, gains in lists:
        if SHORT * len(docs) <= size:
            sums[docs] += gains
        else:
            long.append((int(gains.max()), docs, gains))
    long.sort(key=lambda x: -x[0])
    short = np.flatnonzero(sums)
    if len(short) >= count:
        # The best sums show early what a document has to reach.
        first = short[np.argpartition(-sums[short], count - 1)[:count]]
        scores = gain(long, first, sums[first], 0)[1]
        least = max(least, int(scores.min()))
    ceiling = int(sums.max(initial=0))
    # Lists that bring up documents; all others together stay below what is needed.
    rest, leading = sum(x[0] for x in long) + ceiling, []
    for entry in long:
        if rest < least:
            break
        leading.append(entry[1])
        rest -= entry[0]
    if rest >= least:
        leading.append(short)
    if not leading:
        return short[:0], sums[:0]
    candidates = leading[0] if len(leading) == 1 else np.unique(np.concatenate(leading))
    return gain(long, candidates, sums[candidates], least)


def search(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` best documents (doc_id, text) for each item (item_id, text): item_id,
    rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Rarer
    terms weigh more, and repeats in a document count less the more there are and the longer
    it is. Scores are whole numbers above 0; equal ones go by ascending doc_id. Null ids
    take no part and null texts have no terms; rows with the same item_id and different
    texts are one query; repeated documents are each ranked. Other columns are not read.
    Items are searched in blocks of bounded size."""
    spark = docs.sparkSession
    ship_package(spark)
    kinds = [t.schema[c].dataType for t, c in ((items, "item_id"), (docs, "doc_id"))]
    schema = f"item_id {kinds[0].simpleString()}, doc_id {kinds[1].simpleString()}, score long"
    types = [*map(to_arrow_type, kinds), pa.int64()]
    found = spark.createDataFrame([], schema)
    for ids, terms, queries in query_terms(items):
        path = f"{checkpoint_dir(spark)}/search-index-{uuid.uuid4().hex}"
        build_segments(docs, spark.sparkContext.broadcast(terms), path)
        table = spark.read.parquet(path)
        n, words = (int(x or 0) for x in table.agg(F.sum("documents"), F.sum("words")).first())
        held = np.zeros(len(terms), np.int64)
        # One row for each term of the block.
        for term, docs_with in (table.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t"))
                                .groupBy("t.terms").agg(F.sum("t.sizes")).collect()):
            held[term] = docs_with
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(d) + 1))) for d in held], np.int64)
        shared = spark.sparkContext.broadcast((ids, queries, weights))
        found = found.union(table.select("ids", "lengths", "terms", "sizes", "docs", "times").mapInArrow(
            lambda batches, shared=shared, n=n, words=words: best_documents(batches, shared.value, n, words, count, types),
            schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "item_id", "rank", "doc_id", "score")


def best_documents(batches, shared, n: int, words: int, count: int, types: list):
    """The best ``count`` documents of a task's segments for each query."""
    ids, queries, weights = shared
    best = [([], np.zeros(0, np.int64)) for _ in ids]
    for batch in batches:
        for row in batch.to_pylist():
            docs, times = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("docs", "times"))
            lengths = np.frombuffer(row["lengths"], "<i8")
            norm = 75 + (25 * lengths * n) // max(1, words)
            gains = (1_000_000_000 * times) // (1000 * times + 12 * norm[docs])
            ends = np.cumsum(row["sizes"])
            place = {t: (e - s, e) for t, s, e in zip(row["terms"], row["sizes"], ends)}
            for i, (terms, counts) in enumerate(queries):
                lists = [(docs[slice(*place[t])], gains[slice(*place[t])] * (c * weights[t]))
                         for t, c in zip(terms.tolist(), counts.tolist()) if t in place and weights[t] > 0]
                names, scores = best[i]
                least = int(scores[-1]) if len(scores) >= count else 1
                at, more = best_in_segment(lists, len(lengths), count, least)
                if not len(at):
                    continue
                names = names + [row["ids"][k] for k in at.tolist()]
                scores = np.concatenate([scores, more])
                order = sorted(range(len(names)), key=lambda k: (-scores[k], names[k]))[:count]
                best[i] = [names[k] for k in order], scores[order]
    rows = [(item, name, int(score)) for item, (names, scores) in zip(ids, best) for name, score in zip(names, scores)]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["item_id", "doc_id", "score"])


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
