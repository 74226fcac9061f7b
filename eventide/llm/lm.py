"""Scoring texts with a bigram language model smoothed by deleted interpolation.

    P(word | context) = a * c(context word) / c(context) + b * c(word) / N + c / (V + 1)

The weights a, b, c depend on how often the context occurs, in buckets by powers of
two. Expectation-maximization learns them from held-out counts: each training document
is predicted from the counts of all the others.

Every word is a context of its own. Words go by codes: a number for the frequent ones, at
most 1 / FREQUENT of them, whose counts are broadcast, and a negative hash for the others,
whose counts stay in a distributed table. Word pairs go to the task that owns their rare
word (or, if both words are frequent, the pair), which counts them. That task owns the
second word's count if both are rare, and is sent the first word's. Pairs as common as
frequent words are counted once and then spread over all tasks.
"""

from __future__ import annotations

import gc
import itertools
import math
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.batches import Words, fold, map_documents, mix
from eventide.session import checkpoint_dir
from eventide.sources.tables import table_path

FREQUENT = 1e-5
TOKENS_IN_A_TASK = 1_000_000
END = np.uint64(0x2545F4914F6CDD1D)
UNIT = 2.0 ** 24  # logarithms are multiples of 1 / UNIT, so that their sums are the same in any order
GRID = 4  # steps per power of two in which held-out probabilities are tallied


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice of texts with an end after each text, and their rows."""
    words = Words(texts)
    return (np.insert(words.hashes, words.bounds[1:], END),
            np.insert(words.doc, words.bounds[1:], np.arange(len(texts))))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all tokens of ``docs``, summed in each task first."""

    def run(_, part):
        words, n = np.unique(tokens(part.column("c0"))[0], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return map_documents(docs, ["text"], run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int = 0) -> np.ndarray:
    """The value of each wanted key; ``keys`` are sorted."""
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def bucket(count: np.ndarray) -> np.ndarray:
    """0 for 0, 1 for 1, 2 for 2 and 3, and so on."""
    return np.frexp(count)[1].astype(np.int64)


def rare_code(hashes: np.ndarray) -> np.ndarray:
    return (hashes | np.uint64(3 << 62)).view(np.int64)


def shorten(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes as 32-bit numbers, and where each ends: one number for a frequent word, and
    two for a rare one, of which only the first is negative."""
    rare = codes < 0
    ends = np.cumsum(1 + rare)
    numbers = np.empty(ends[-1] if len(ends) else 0, np.int32)
    numbers[ends - 1] = codes & 0x7FFFFFFF
    numbers[ends[rare] - 2] = (codes[rare] >> 31).astype(np.int32)
    return numbers, ends


def lengthen(numbers: np.ndarray) -> np.ndarray:
    """The codes that ``shorten`` made ``numbers`` of."""
    at = np.flatnonzero(numbers >= 0)
    codes = numbers[at].astype(np.int64)
    rare = np.diff(at, prepend=-1) == 2
    codes[rare] |= numbers[at[rare] - 1].astype(np.int64) << 31
    return codes


def pair_hash(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    return mix(word.view(np.uint64) * np.uint64(3) + context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def frequent(total: int) -> int:
    """The count from which words and pairs are frequent."""
    return max(1, math.ceil(FREQUENT * total))


class Model:
    """What every task needs to know: totals, and the counts of frequent words and pairs."""

    def __init__(self, total: int, types: int, words: np.ndarray, counts: np.ndarray, parts: int):
        self.total, self.types, self.parts = total, types, parts
        order = np.argsort(words)
        self.words, self.counts = words[order], np.append(counts[order], 0)
        self.pairs = self.pair_counts = np.zeros(0, np.int64)
        self.weights = np.full((64, 3), 1 / 3)

    def code(self, hashes: np.ndarray) -> np.ndarray:
        number = look_up(self.words, np.arange(len(self.words)), hashes, -1)
        return np.where(number < 0, rare_code(hashes), number)

    def task(self, code: np.ndarray) -> np.ndarray:
        return ((code.view(np.uint64) >> np.uint64(20)) % np.uint64(self.parts)).astype(np.int32)

    def owner(self, word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """The task that counts each pair."""
        return self.task(np.where(word < 0, word, np.where(context < 0, context, pair_hash(word, context).view(np.int64))))

    def common(self, word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """The counts of common pairs; 0 for all others."""
        return np.where((word < 0) | (context < 0), 0, look_up(self.pairs, self.pair_counts, word << 32 | context))


def pairs_of(model: Model, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The distinct pairs of each text: row, word, context and number."""
    hashes, rows = tokens(texts)
    word, start = model.code(hashes), model.code(np.array([END]))[0]
    context = np.where(np.append(-1, rows[:-1]) == rows, np.append(0, word[:-1]), start)
    _, at, n = np.unique(pair_hash(word, context) + mix(rows.astype(np.uint64)), return_index=True, return_counts=True)
    return rows[at], word[at], context[at], n


def packed(keys: np.ndarray, columns: list, pairs: tuple = ()) -> tuple[np.ndarray, list]:
    """Lists of the columns' values for each distinct key, and where each key first stands.
    The words and contexts in ``pairs`` make one more list, of shortened codes."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    bounds = np.append(starts, len(keys))
    lists = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(c[order])) for c in columns]
    if pairs:
        numbers, ends = shorten(np.stack([x[order] for x in pairs], 1).ravel())
        lists.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends)[2 * bounds].astype(np.int32)), pa.array(numbers)))
    return order[starts], lists


def flat(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in columns]


def rare_counts(docs: DataFrame, counts: DataFrame, shared) -> DataFrame:
    """The counts of rare words that each task needs: of the words that it owns, and of
    contexts that stand before them."""

    def own(batches):
        model = shared.value
        for batch in batches:
            word = rare_code(batch.column(0).to_numpy().view(np.uint64))
            task = model.task(word)
            first, lists = packed(task, [word, batch.column(1).to_numpy().astype(np.int32)])
            yield pa.RecordBatch.from_arrays([pa.array(task[first]), pa.array(np.zeros(len(first), bool)), *lists],
                                             ["task", "asks", "word", "n"])

    def ask(_, part):
        model = shared.value
        _, word, context, _ = pairs_of(model, part.column("c0"))
        rare = (word < 0) & (context < 0)
        asking, context = model.task(word[rare]), context[rare]
        task = model.task(context)
        away = asking != task
        asking, context, task = asking[away], context[away], task[away]
        first, lists = packed(task, [context, asking])
        return pa.RecordBatch.from_arrays([pa.array(task[first]), pa.array(np.ones(len(first), bool)), *lists],
                                          ["task", "asks", "word", "n"])

    def answer(table: pa.Table) -> pa.Table:
        model = shared.value
        word, n = flat(table.filter(pc.invert(table.column("asks"))), "word", "n")
        order = np.argsort(word)
        word, n = word[order], n[order]
        context, asking = flat(table.filter(table.column("asks")), "word", "n")
        _, at = np.unique(context.view(np.uint64) + mix(asking.astype(np.uint64)), return_index=True)
        context, asking = context[at], asking[at]
        found = look_up(word, n, context)
        seen = found > 0
        task = np.concatenate([model.task(word), asking[seen]])
        first, lists = packed(task, [np.concatenate([word, context[seen]]), np.concatenate([n, found[seen]]).astype(np.int32)])
        return pa.table([pa.array(task[first]), *lists], ["task", "word", "n"])

    schema = "task int, asks boolean, word array<long>, n array<int>"
    asked = map_documents(docs, ["text"], ask, schema)
    return counts.select("word", "n").mapInArrow(own, schema).unionByName(asked).groupBy("task").applyInArrow(
        answer, "task int, word array<long>, n array<int>")


def training_pairs(docs: DataFrame, shared) -> DataFrame:
    """For each slice of texts and task, the distinct pairs by their number ``n`` in a
    text, and how many ``texts`` hold them so often."""

    def run(_, part):
        model = shared.value
        _, word, context, n = pairs_of(model, part.column("c0"))
        _, at, texts = np.unique(pair_hash(word, context) + mix(n.astype(np.uint64)), return_index=True, return_counts=True)
        word, context = word[at], context[at]
        task = model.owner(word, context)
        first, lists = packed(task, [n[at].astype(np.int32), texts.astype(np.int32)], (word, context))
        return pa.RecordBatch.from_arrays([pa.array(task[first]), *lists], ["task", "n", "texts", "pairs"])

    return map_documents(docs.where("training"), ["text"], run,
                         "task int, n array<int>, texts array<int>, pairs array<int>")


def dealt_pairs(docs: DataFrame, shared) -> DataFrame:
    """For each slice of texts and task, the distinct pairs of each document with their
    number ``n``, and how many pairs (``size``) belong to the document in each ``row`` of the
    slice. One of a slice's tasks also carries its doc_ids."""

    def run(turn, part):
        model = shared.value
        rows, word, context, n = pairs_of(model, part.column("c2"))
        # Common pairs go anywhere, as every task knows their counts.
        anywhere = model.task(mix(pair_hash(word, context) + mix(rows.astype(np.uint64) + np.uint64(len(word)))).view(np.int64))
        task = np.where(model.common(word, context) > 0, anywhere, model.owner(word, context))
        group = task.astype(np.int64) * len(part) + rows
        order = np.argsort(group)
        group, task = group[order], task[order]
        first, lists = packed(task, [n[order].astype(np.int32)], (word[order], context[order]))
        at = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        _, (row, size) = packed(task[at], [rows[order][at].astype(np.int32), np.diff(np.append(at, len(group))).astype(np.int32)])
        training = pa.ListArray.from_arrays(row.offsets, part.column("c1").take(row.values))
        place = pa.array(np.full(len(first), TaskContext.get().partitionId() << 32 | next(turn)))
        ends = np.append(0, np.full(len(first), len(part))).astype(np.int32)  # all in the first row
        doc_ids = pa.ListArray.from_arrays(pa.array(ends), part.column("c0"))
        return pa.RecordBatch.from_arrays([pa.array(task[first]), place, doc_ids, row, training, size, *lists],
                                          ["task", "slice", "doc_ids", "row", "training", "size", "n", "pairs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_documents(docs, ["doc_id", "training", "text"], run, f"task int, slice long, doc_ids array<{kind}>, row array<int>, "
                         "training array<boolean>, size array<int>, n array<int>, pairs array<int>", itertools.count)


class Counted:
    """The pairs of one task with the training counts of their words. Rows without
    pairs hold the counts of rare words."""

    def __init__(self, model: Model, table: pa.Table):
        known = pc.is_null(table.column("pairs"))
        rare, counts = flat(table.filter(known), "word", "n")
        order = np.argsort(rare)
        rare, counts = rare[order], counts[order]
        self.table = table.filter(pc.invert(known))
        pairs, self.n = flat(self.table, "pairs", "n")
        self.word, self.context = lengthen(pairs).reshape(-1, 2).T.copy()
        self.of_word, self.of_context = (
            np.where(x < 0, look_up(rare, counts, x), model.counts[np.maximum(x, 0)]) for x in (self.word, self.context))

    def of_pair(self, seen: np.ndarray) -> np.ndarray:
        """Each pair's sum of ``seen``."""
        _, at = np.unique(pair_hash(self.word, self.context), return_inverse=True)
        return np.bincount(at, seen)[at] if len(at) else np.zeros(0)


def tally(model: Model, table: pa.Table) -> pa.Table:
    """How often held-out estimates of each size occur, on a logarithmic grid, and the
    counts of common pairs, whose cells are negative."""
    x = Counted(model, table)
    times = x.n * flat(x.table, "texts")[0].astype(np.int64)
    of_pair = x.of_pair(times)
    others = np.maximum(x.of_context - x.n, 0)
    pair = (of_pair - x.n) / np.maximum(others, 1)
    word = (x.of_word - x.n) / model.total
    cells = [np.where(p > 0, np.rint(-GRID * np.log2(np.maximum(p, 1e-300))), -1).astype(np.int64) for p in (pair, word)]
    keys, at = np.unique((bucket(others) << 40) | (cells[0] + 1 << 20) | (cells[1] + 1), return_inverse=True)
    often = (of_pair >= frequent(model.total)) & (x.word >= 0) & (x.context >= 0)
    common, first = np.unique(x.word[often] << 32 | x.context[often], return_index=True)
    return pa.table({"cell": np.append(keys, -1 - common),
                     "n": np.append(np.bincount(at, times, len(keys)), of_pair[often][first]).astype(np.int64)})


def learn_weights(cells: np.ndarray, n: np.ndarray, types: int, rounds: int = 100) -> np.ndarray:
    """Mixture weights for each bucket by expectation-maximization."""
    level, size = cells >> 40, [(cells >> 20 & 0xFFFFF) - 1, (cells & 0xFFFFF) - 1]
    chance = np.stack([*(np.where(s >= 0, 2.0 ** (-s / GRID), 0) for s in size), np.full(len(cells), 1 / (types + 1))], 1)
    weights = np.full((64, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[level] * chance
        part *= (n / part.sum(axis=1))[:, None]
        total = np.stack([np.bincount(level, part[:, k], 64) for k in range(3)], 1) + 1e-3
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def log10(chance: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(chance) * UNIT) / UNIT


SUMS = ("n_tokens", "n_known", "base_score", "score")


def sums(model: Model, table: pa.Table) -> pa.Table:
    """For each slice, its documents' parts of the counts and scores."""
    x = Counted(model, table)
    size, training = flat(x.table, "size", "training")
    rows = len(size)
    row = np.repeat(np.arange(rows), size)
    common = model.common(x.word, x.context)
    of_pair = np.where(common > 0, common, x.of_pair(np.where(training.astype(bool)[row], x.n, 0)))
    w = model.weights[bucket(x.of_context)]
    chance = (w[:, 0] * of_pair / np.maximum(x.of_context, 1) + w[:, 1] * x.of_word / max(model.total, 1)
              + w[:, 2] / (model.types + 1))
    base = (x.of_word + 0.1) / (model.total + 0.1 * (model.types + 1))
    places = x.table.column("row").combine_chunks()
    bounds = pa.array(np.append(0, np.cumsum(pc.list_value_length(places).to_numpy(zero_copy_only=False))).astype(np.int32))
    parts = [np.bincount(row, x.n * part, rows) for part in (1, x.of_word > 0, log10(base), log10(chance))]
    return pa.table([x.table.column("slice"), x.table.column("doc_ids"), places,
                     *(pa.ListArray.from_arrays(bounds, pa.array(part)) for part in parts)], ["slice", "doc_ids", "row", *SUMS])


def add_up(table: pa.Table) -> pa.Table:
    """The sums of each document of one slice."""
    known = table.filter(pc.greater(pc.list_value_length(table.column("doc_ids")), 0))
    doc_ids = known.slice(0, 1).column("doc_ids").combine_chunks().flatten()
    row, *parts = flat(table, "row", *SUMS)
    total = [np.bincount(row, part, len(doc_ids)) for part in parts]
    return pa.table([doc_ids, *(pa.array(t.astype(np.int64) if i < 2 else t) for i, t in enumerate(total))], ["doc_id", *SUMS])


def score_texts(docs: DataFrame, training) -> DataFrame:
    """One row per doc_id: n_tokens, n_known, train_tokens, base_score, score.

    Words are runs without ASCII white space, A-Z lower-cased, and each text ends with
    one more token. ``training`` is a condition that marks the rows to learn from.
    ``score`` is the log10 probability of the whole text, ``base_score`` that of single
    words with 0.1 added to each count. A null or empty text is just its end. Rows that
    share a doc_id are scored as one text; other columns are not read."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select("doc_id", training.alias("training"), "text")
    counts = count_words(docs.where("training")).checkpoint()
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = frequent(total)
    often = counts.where(F.col("n") >= least).collect()  # at most 1 / FREQUENT rows
    parts = max(1, math.ceil(total / TOKENS_IN_A_TASK))
    model = Model(total, types, np.array([r.word for r in often], np.int64).view(np.uint64),
                  np.array([r.n for r in often], np.int64), parts)
    rare = rare_counts(docs, counts.where(F.col("n") < least), spark.sparkContext.broadcast(model)).checkpoint()

    def by_task(deal, run, schema):
        shared = spark.sparkContext.broadcast(model)
        return deal(docs, shared).unionByName(rare, allowMissingColumns=True).groupBy("task").applyInArrow(
            lambda table: run(shared.value, table), schema)

    # The grid bounds the number of cells, and FREQUENT that of common pairs, whatever the corpus.
    cells = by_task(training_pairs, tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cell, n = cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.int64)
    model.weights = learn_weights(cell[cell >= 0], n[cell >= 0].astype(float), types)
    order = np.argsort(-1 - cell[cell < 0])
    model.pairs, model.pair_counts = (-1 - cell[cell < 0])[order], n[cell < 0][order]
    # Spark deletes the first pass's shuffle files once its plan is garbage, which takes two
    # collections: one finds the plan, the next the shuffle that it held.
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)
    kind = docs.schema["doc_id"].dataType.simpleString()
    # What a task finds goes back to the slices, each of which adds up its own documents.
    found = by_task(dealt_pairs, sums, f"slice long, doc_ids array<{kind}>, row array<int>, "
                    + ", ".join(f"{c} array<double>" for c in SUMS))
    parts_of = found.groupBy("slice").applyInArrow(
        add_up, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return parts_of.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learnt from those outside fold 0 of 10."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return score_texts(docs, fold("doc_id", 10) != 0).select(
        "doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
