"""Exact duplicates through an extendible-hash index on shared files.

A directory over the leading bits of each text's hash sends it to a bucket. The
directory starts with one bucket and doubles wherever a bucket is overfull; when a
bucket holds so many copies of one text that no further bit can split it, it gets
overflow pages instead. Tasks own ranges of buckets, chain the texts of equal hash
and compare their bytes: a text's place in its chain says which texts it equals. The
first copies of each overflow page are then compared with those of the bucket's other
pages. The resulting index is a Parquet table in the shared checkpoint folder.
"""

from __future__ import annotations

import math
import uuid
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.llm.batches import map_documents
from eventide.session import checkpoint_dir, default_buckets, ship_package
from eventide.sources.tables import table_path


def normal_bytes(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased; null counts as empty."""
    return (text or "").encode().lower()


def build_directory(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each hash prefix, its bucket and the bucket's pages.

    ``counts`` has the texts of every prefix at the greatest depth. A bucket with
    more than ``capacity`` texts splits in two by the next bit, down to that depth,
    and into pages beyond it."""
    depth = len(counts).bit_length() - 1
    totals = [counts]
    for _ in range(depth):
        totals.append(totals[-1].reshape(-1, 2).sum(axis=1))
    bucket, pages = np.zeros(len(counts), np.int32), []
    split = [(0, 0)]
    while split:
        bits, prefix = split.pop()
        held = int(totals[depth - bits][prefix])
        if held > capacity and bits < depth:
            split += [(bits + 1, 2 * prefix + 1), (bits + 1, 2 * prefix)]
            continue
        width = 1 << (depth - bits)
        bucket[prefix * width:(prefix + 1) * width] = len(pages)
        pages.append(max(1, math.ceil(held / capacity)))
    return bucket, np.array(pages, np.int32)


CHAIN = ["bucket", "page", "key", "link"]


def link_in_chain(chain: list, text: bytes) -> tuple[int, str, bool]:
    """The place of ``text`` in a chain of different (text, digest) with the same hash,
    its SHA-256, and whether it is new there."""
    for link, (held, digest) in enumerate(chain):
        if held == text:
            return link, digest, False
    chain.append((text, sha256(text).hexdigest()))
    return len(chain) - 1, chain[-1][1], True


def build_index(docs: DataFrame, path: str, capacity: int | None = None) -> None:
    """Write the index of all rows of ``docs`` to ``path``: bucket, page, key (hash),
    link (place in the chain of that key on that page), doc_id, text_sha256, and first,
    the text of each chain's new links where the bucket has more than one page.
    ``capacity`` is the texts that a bucket or page should hold; by default a sixteenth
    of what a shuffle partition gets."""
    spark = docs.sparkSession
    ship_package(spark)
    rows, parts = docs.count(), default_buckets(spark)
    capacity = capacity or max(16, math.ceil(rows / parts / 16))
    depth = max(1, math.ceil(math.log2(max(2, rows / capacity))) + 2)
    shift = 64 - depth

    def count(_, part):
        cells = [xxhash.xxh3_64_intdigest(normal_bytes(t)) >> shift for t in part.column("c0").to_pylist()]
        found, n = np.unique(np.array(cells, np.int64), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["cell", "n"])

    # One number for each directory entry, a few times rows / capacity in all.
    cells = map_documents(docs, ["text"], count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    counts = np.zeros(1 << depth, np.int64)
    for cell, n in cells:
        counts[cell] = n
    shared = spark.sparkContext.broadcast(build_directory(counts, capacity))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def place(_, part):
        bucket, pages = shared.value
        keys = np.array([xxhash.xxh3_64_intdigest(normal_bytes(t)) for t in part.column("c1").to_pylist()], np.uint64)
        home = bucket[keys >> np.uint64(shift)]
        turn = np.array([xxhash.xxh3_64_intdigest(str(i)) for i in part.column("c0").to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays(
            [pa.array(home), pa.array((turn % pages[home].astype(np.uint64)).astype(np.int32)),
             pa.array(pages[home] > 1), pa.array(keys.view(np.int64)), part.column("c0"), part.column("c1")],
            ["bucket", "page", "shared", "key", "doc_id", "text"])

    def chain(batches):
        at, texts = None, []
        for batch in batches:
            links, digests, firsts = [], [], []
            columns = [batch.column(c).to_pylist() for c in ("bucket", "page", "key", "shared", "text")]
            for *here, shared_key, text in zip(*columns):
                if here != at:
                    at, texts = here, []
                text = normal_bytes(text)
                link, digest, new = link_in_chain(texts, text)
                links.append(link)
                digests.append(digest)
                firsts.append(text if new and shared_key else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("bucket", "page", "key")), pa.array(links, pa.int32()),
                 batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(firsts, pa.binary())],
                [*CHAIN, "doc_id", "text_sha256", "first"])

    placed = map_documents(docs, ["doc_id", "text"], place,
                           f"bucket int, page int, shared boolean, key long, doc_id {kind}, text string")
    (placed.repartition(parts, "bucket", "page").sortWithinPartitions("bucket", "page", "key")
     .mapInArrow(chain, f"bucket int, page int, key long, link int, doc_id {kind}, text_sha256 string, first binary")
     .write.parquet(path))


def match_pages(index: DataFrame) -> DataFrame:
    """For the chains on overflow pages, each link's place in one chain for the whole
    bucket: bucket, page, key, link and joint. A page sends one copy of each text."""

    def task(batches):
        at, texts = None, []
        for batch in batches:
            joint = []
            for *here, text in zip(*(batch.column(c).to_pylist() for c in ("bucket", "key", "first"))):
                if here != at:
                    at, texts = here, []
                joint.append(link_in_chain(texts, text)[0])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in CHAIN), pa.array(joint, pa.int32())],
                                             [*CHAIN, "joint"])

    firsts = index.where("first is not null").select(*CHAIN, "first")
    return (firsts.repartition("bucket", "key").sortWithinPartitions("bucket", "key", "page", "link")
            .mapInArrow(task, "bucket int, page int, key long, link int, joint int"))


def exact_duplicates(docs: DataFrame, capacity: int | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when their bytes are, after lower-casing A-Z; null is empty. Of
    equal texts the row with the largest doc_id stays; a null doc_id is the smallest.
    Rows that repeat a doc_id and text all count in group_size and are all marked kept
    if that id stays. Other columns are not read."""
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/text-index-{uuid.uuid4().hex}"
    build_index(docs, path, capacity)
    index = spark.read.parquet(path)
    # Summed in each task before the shuffle; copies of a popular text then join by page.
    links = index.groupBy(*CHAIN).agg(F.max("doc_id").alias("last"), F.count("*").alias("copies"))
    text = Window.partitionBy("bucket", "key", F.coalesce("joint", "link"))
    groups = links.join(match_pages(index), CHAIN, "left").select(
        *CHAIN, F.max("last").over(text).alias("keep_id"), F.sum("copies").over(text).alias("group_size"))
    return index.join(groups, CHAIN).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact copies among all documents."""
    return exact_duplicates(spark.read.parquet(table_path(folder, "documents")))
