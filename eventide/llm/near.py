"""Near-duplicate documents: similarity sketches, banding, exact verification.

A text's set holds its distinct word shingles. Fast similarity sketching hashes the
set's elements into the coordinates of a sketch in rounds: a coordinate takes the
least hash of the first round that reaches it, and later rounds fill the rest one by
one, so every coordinate is filled whatever the size of the set. Two sets agree in a
coordinate with a chance equal to their Jaccard similarity. Texts that agree in a
whole band of coordinates are candidates; their full sets decide.

Large groups never turn into rows for all their pairs. Texts with equal sets count as
one. Each bucket of a band ties its members to one of them, and the components of these
ties are clusters of candidates. A cluster is dealt into blocks of bounded size; a task
compares two blocks as matrices and gives one link for each text that has any.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.batches import Words, map_documents, mix
from eventide.session import checkpoint_dir, ship_package
from eventide.sources.tables import table_path

BANDS, ROWS = 32, 6
SIZE = BANDS * ROWS
BLOCK = 400
COLUMNS = 4096


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and the bounds of its set. With
    fewer than ``size`` words, the whole sequence is the only shingle."""
    words = Words(texts)
    hashes, rows = words.grams(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = np.array([hash_sequence(words.hashes[words.bounds[i]:words.bounds[i + 1]]) for i in short], np.uint64)
    hashes, rows = np.concatenate([hashes, whole]), np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def hash_sequence(hashes: np.ndarray) -> np.uint64:
    total = np.uint64(len(hashes))
    for h in hashes:
        total = mix(np.array([total * np.uint64(3) + h]))[0]
    return total


def sketch(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of SIZE coordinates for each set; an empty set keeps the largest value everywhere."""
    count = len(bounds) - 1
    empty = np.uint64(2 ** 64 - 1)
    out = np.full(count * SIZE, empty)
    rows = np.repeat(np.arange(count), np.diff(bounds))
    for turn in range(2 * SIZE):
        if not len(sets):
            break
        h = mix(sets + np.uint64(0x9E3779B97F4A7C15 * (turn + 1) % 2 ** 64))
        at = rows * SIZE + ((h >> np.uint64(32)) % np.uint64(SIZE) if turn < SIZE else np.uint64(turn - SIZE)).astype(np.int64)
        # Only coordinates that earlier rounds left open take part.
        free = out[at] == empty
        at, h = at[free], np.minimum(h[free], empty - np.uint64(1))
        np.minimum.at(out, at, h)
        waiting = (out.reshape(count, SIZE) == empty).any(axis=1)
        sets, rows = sets[waiting[rows]], rows[waiting[rows]]
    return out.reshape(count, SIZE)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit signature of the set and its bands' hashes."""

    def run(_, part):
        sets, bounds = shingle_sets(part.column("c1"), words)
        table, n = sketch(sets, bounds), np.diff(bounds)
        bands = np.zeros((len(n), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for r in range(ROWS):
            bands = mix(bands * np.uint64(5) + table[:, r::ROWS])
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
        signature = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
        ends = np.arange(0, len(n) * BANDS + 1, BANDS, dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [part.column("c0"), pa.array(n.astype(np.int64)), *map(pa.array, signature),
             pa.ListArray.from_arrays(ends, pa.array(bands.view(np.int64).ravel()))],
            ["doc_id", "n_shingles", "sig0", "sig1", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_documents(docs, ["doc_id", "text"], run, f"doc_id {kind}, n_shingles long, sig0 long, sig1 long, "
                         "bands array<long>")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the least index that it reaches over pairs sharing ``percent`` % of their union."""
    sizes = np.array([len(x) for x in sets])
    found, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts > 1)  # other elements are in no intersection
    column = np.full(len(found), -1)
    column[shared] = np.arange(len(shared))
    rows, columns = np.repeat(np.arange(len(sets)), sizes), column[at]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, len(shared), COLUMNS):
        a, b = np.searchsorted(columns, [start, start + COLUMNS])
        holds = np.zeros((len(sets), min(COLUMNS, len(shared) - start)), np.float32)
        holds[rows[a:b], columns[a:b] - start] = 1
        common += holds @ holds.T
    near = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(near, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(near, label, len(sets)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def links_within(clusters: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join what is linked within each cluster (node, label)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(_, part):
        sets, bounds = shingle_sets(part.column("c1"), words)
        return pa.RecordBatch.from_arrays(
            [part.column("c0"), pa.array([sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
            ["node", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("node").combine_chunks()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        # Rows arrive in any order; sorted, they give the same links each time.
        order = pc.sort_indices(ids)
        ids = ids.take(order)
        label = linked([sets[i] for i in order.to_numpy()], percent)
        far = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": ids.take(pa.array(label[far])), "b": ids.take(pa.array(far))})

    blocks = clusters.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = clusters.join(blocks, "label").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # A text meets every block of its cluster once; one block alone meets itself.
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    meets = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(others, lambda k: k != F.col("own")))
    dealt = dealt.select("node", "label", "own", meets.alias("meets"))
    picked = docs.select("doc_id", "text").join(dealt.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = map_documents(picked, ["doc_id", "text"], run, f"node {kind}, shingles binary")
    return (dealt.join(sets, "node").select("node", "shingles", "label", "own", F.explode("meets").alias("other"))
            .groupBy("label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .applyInArrow(compare, f"a {kind}, b {kind}"))


def components(links: DataFrame) -> DataFrame:
    """node and label, the least node reachable over links (a, b), for every node in a link.

    Labels pass along links and then jump to their own label's label, until nothing
    changes; each round is checkpointed."""
    # Both directions come from one pass over the links, so each link has its mirror image.
    ways = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("node"), F.col("a").alias("other")))
    both = links.select(F.inline(ways)).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("label")).checkpoint()
    while True:
        heard = both.join(labels.toDF("other", "heard"), "other").groupBy("node").agg(F.min("heard").alias("heard"))
        nearer = labels.join(heard, "node").select("node", F.least("label", "heard").alias("near"), "label")
        jumped = nearer.join(labels.toDF("near", "far"), "near", "left").select(
            "node", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved")).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where("moved").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Two texts are linked when their sets of ``words``-word shingles share at least
    ``percent`` % of their union; component_id is the least doc_id reachable over links
    and kept marks the document that bears it. A null or empty text, one without words
    and a row without doc_id are linked with nothing and kept (the last with a null component_id). Rows with the same doc_id
    count as one document. Other columns are not read. A pair just at 80 % is missed with
    a chance of 0.006 %, unless others link it."""
    spark = docs.sparkSession
    ship_package(spark)
    path = f"{checkpoint_dir(spark)}/sketches-{uuid.uuid4().hex}"
    sketches(docs, words).write.parquet(path)
    table = spark.read.parquet(path)
    same = ["sig0", "sig1", "n_shingles"]
    classes = table.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("head"))
    heads = table.join(classes.select(F.col("head").alias("doc_id")).distinct(), "doc_id", "left_semi")
    rows = heads.select(F.explode("bands").alias("band"), "doc_id")
    hubs = rows.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    # A text has at most one tie for each band. Tying them all to the least leaves few distinct ones.
    ties = rows.join(hubs, "band").groupBy("doc_id").agg(F.min("a").alias("a"), F.collect_set("a").alias("hubs")).select(
        "a", F.explode(F.array_union("hubs", F.array("doc_id"))).alias("b")).where("a != b").distinct()
    final = components(links_within(components(ties), docs, words, percent))

    label = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "head", "doc_id"))
    return (table.join(classes, same, "left").join(final, F.col("head") == F.col("node"), "left")
            .select("doc_id", "n_shingles", label.alias("component_id"),
                    (F.col("doc_id").isNull() | (F.col("doc_id") == label)).alias("kept")))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80 % of their four-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")), words=4)
