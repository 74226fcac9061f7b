"""Token-id files compressed with a grammar, for random access.

Documents are written in ascending id order. Each row of the Parquet files is a
block of whole documents whose ids are compressed on their own by repeated pair
replacement (Re-Pair): in each round the most frequent pairs of adjacent ids become
new symbols. A block stores its rules, the length each symbol expands to, and where
its documents start, so a document, or a stretch of one, is read without expanding
the rest. Files are written and read by Spark, so they may lie in any store.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from eventide.llm.batches import map_documents, slices
from eventide.llm.bpe import CACHE_LENGTH, CACHE_WORDS, PLAIN, WordBpe, tokenizer_json, word_bpe
from eventide.session import checkpoint_dir, ship_package
from eventide.sources.tables import table_path

END_ID = 1
ROUNDS = 8
LEAST_COUNT = 8
BLOCK_BYTES = 4 << 20
LEARN_WORDS = 10_000
CHOICES = 1000

# A full stop or comma right after a letter or digit is a word of its own if a space follows.
WORD_END = re.compile(r"[.,](?<=[^\W_].)(?= )")


class LibraryWords(WordBpe):
    """Encodes words with the tokenizers library's own model, many new words in one call."""

    def __init__(self, content: str):
        super().__init__(content)
        model = json.loads(content)
        model |= dict.fromkeys(["normalizer", "post_processor", "truncation", "padding"])
        model |= {"added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}}
        self.spaced_words = Tokenizer.from_str(json.dumps(model))
        self.is_last = np.array([name.endswith(self.suffix) for name in self.names])

    def merged(self, word: str) -> list[int]:
        return [token.id for token in self.library.model.tokenize(word)]

    def __missing__(self, stretch: str) -> bytes:
        if stretch.startswith("\n"):
            return self.special[stretch[1:]].to_bytes(4, "little")
        return super().__missing__(stretch)

    def learn(self, stretches: list[str]) -> None:
        """Keep the ids of those new stretches that are words."""
        words = [s for s in stretches if s.isalpha() and len(s) <= CACHE_LENGTH and (s.isascii() or PLAIN.match(s))]
        if len(self) + len(words) > CACHE_WORDS:
            self.clear()
        for start in range(0, len(words), LEARN_WORDS):
            some = words[start:start + LEARN_WORDS]
            text = " ".join([w if w.isascii() else w.encode().decode("latin-1").translate(self.byte_names) for w in some])
            ids = np.array(self.spaced_words.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4")
            # Only the last token of a word bears the suffix.
            ends, data = (4 * np.flatnonzero(self.is_last[ids]) + 4).tolist(), ids.tobytes()
            self.update(zip(some, [data[a:b] for a, b in zip([0, *ends], ends)], strict=True))

    def spaced(self, text: str | None) -> str:
        """A text's normalized stretches, a space apart, most of them single words. Special
        tokens get a line break in front, which no other stretch has."""
        if text and any(token in text for token in self.special):
            return " ".join(["\n" + part if part in self.special else self.spaced(part)
                             for part in self.special_pattern.split(text)])
        text = self.normal(text or "").replace("\n", " ")
        return WORD_END.sub(r" \g<0>", text) if PLAIN.match(text) else text

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. Each distinct stretch
        is looked up once."""
        rows = pc.split_pattern(pa.array(map(self.spaced, texts), pa.large_string()), " ")
        stretches = rows.flatten().dictionary_encode()
        distinct = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.get, distinct))
        new = [i for i, ids in enumerate(known) if ids is None]
        self.learn([distinct[i] for i in new])
        for i in new:
            known[i] = self[distinct[i]]
        found = pa.array(known, pa.large_binary()).take(stretches.indices)
        _, ends, ids = found.buffers()
        ends = np.frombuffer(ends, np.int64)[rows.offsets.to_numpy()] // 4
        return np.frombuffer(ids, "<i4")[:ends[-1]], np.diff(ends)


def compress(ids: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Replace frequent pairs, never across a document's end. Within a round no
    symbol is both first of one chosen pair and second of another, so that different
    chosen pairs cannot overlap and one pass replaces all of them; of a run of equal
    ids, every two become one."""
    symbols, base = ids.astype(np.int64), int(ids.max(initial=0)) + 1
    last = ends[np.diff(ends, prepend=0) > 0] - 1  # where documents end among the symbols
    top, rules = base, []

    def tally(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs.sort()
        change = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        return pairs[change], np.diff(np.append(change, len(pairs)))

    def pairs_at(*places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs that begin at any of these places within documents, and how often each does."""
        picked = np.zeros(len(symbols), bool)
        for place in places:
            picked[place] = True
        picked[last] = False
        at = np.flatnonzero(picked)
        return tally(symbols[at] << 32 | symbols[at + 1])

    often, counts = tally(np.delete(symbols[:-1] << 32 | symbols[1:], last[:-1]))
    for _ in range(ROUNDS):
        often, counts = often[counts >= LEAST_COUNT], counts[counts >= LEAST_COUNT]
        ranked = often[np.argsort(-counts, kind="stable")]
        chosen, second = {}, set()
        partner, follows, new = np.full(top, -1), np.zeros(top, bool), np.zeros(top, np.int64)
        for start in range(0, len(ranked), CHOICES):
            a, b = ranked[start:start + CHOICES] >> 32, ranked[start:start + CHOICES] & 0xFFFFFFFF
            free = (partner[a] < 0) & ~follows[a] & (partner[b] < 0)
            for a, b in zip(a[free].tolist(), b[free].tolist()):
                if a not in chosen and a not in second and b not in chosen:
                    chosen[a] = b
                    second.add(b)
            firsts = np.fromiter(chosen, np.int64)
            partner[firsts] = np.fromiter(chosen.values(), np.int64)
            follows[partner[firsts]] = True
        if not chosen:
            break
        new[firsts] = np.arange(top, top + len(chosen))
        rules += chosen.items()
        match = partner[symbols[:-1]] == symbols[1:]
        match[last[:-1]] = False
        hit = np.flatnonzero(match)
        # Only pairs of equal ids can follow each other directly; every second one of these goes.
        place = np.arange(len(hit))
        run = np.maximum.accumulate(np.where(np.append(True, hit[1:] != hit[:-1] + 1)[:len(hit)], place, 0))
        hit = hit[(place - run) % 2 == 0]
        # Counts change only around replaced pairs: old pairs get rarer, and others have a new symbol.
        gone, times = pairs_at(hit - 1, hit, hit + 1)
        at = np.minimum(np.searchsorted(gone, often), len(gone) - 1)
        counts = counts - np.where(gone[at] == often, times[at], 0)
        symbols[hit] = new[symbols[hit]]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        symbols, last, top = symbols[keep], last - np.searchsorted(hit, last), top + len(chosen)
        hit -= np.arange(len(hit))
        made, times = pairs_at(hit - 1, hit)
        often, counts = np.append(often, made[times >= LEAST_COUNT]), np.append(counts, times[times >= LEAST_COUNT])
        order = np.argsort(often)
        often, counts = often[order], counts[order]
    pairs = np.array(rules, np.int64).reshape(-1, 2)
    lengths = np.ones(top, np.int64)
    for i, (a, b) in enumerate(rules):
        lengths[base + i] = lengths[a] + lengths[b]
    # Where each document starts among the symbols; empty documents start where the next does.
    starts = np.searchsorted(np.cumsum(lengths[symbols]), np.append(0, ends), side="left") + (np.append(0, ends) > 0)
    return {"base": base, "rules": pairs, "lengths": lengths[base:], "symbols": symbols, "starts": starts}


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """Replace new symbols by their pairs until only ids are left."""
    while len(at := np.flatnonzero(symbols >= base)):
        widths = np.ones(len(symbols), np.int64)
        widths[at] = 2
        pairs = rules[symbols[at] - base]
        first = np.cumsum(widths)[at] - 2
        symbols = np.repeat(symbols, widths)
        symbols[first], symbols[first + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def expand_block(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """Like ``expand``, for many symbols: each rule is expanded once and copied from there."""
    table = np.append(np.arange(base), expand(np.arange(base, base + len(rules)), rules, base))
    lengths = np.append(np.ones(base, np.int64), lengths)
    starts, widths = np.cumsum(lengths) - lengths, lengths[symbols]
    ends = np.cumsum(widths)
    return table[np.arange(widths.sum()) + np.repeat(starts[symbols] - ends + widths, widths)]


FILE_SCHEMA = ("shard int, block int, start long, doc_ids array<{id}>, doc_tokens array<int>, base int, "
               "rules binary, rule_lengths binary, symbols binary, doc_starts binary")


def write_token_files(docs: DataFrame, path: str, content: str, end_id: int = END_ID) -> None:
    """Encode whole texts, append ``end_id`` to each, and write the blocks to ``path``.

    Rows are ordered by doc_id (null first, ties by text) and split into ranges of
    about equal size, one shard each. ``start`` counts the ids before a block in
    its shard. A null text counts as empty and leaves just the end id."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(content)
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .select(F.spark_partition_id().alias("shard"), "doc_id", "text"))

    def task(batches: Iterator[pa.RecordBatch]):
        words, start, block = word_bpe(LibraryWords, shared.value), 0, 0
        for part in (p for batch in batches for p in slices(batch, "text", BLOCK_BYTES)):
            ids, counts = words.encode_all(part.column("text").to_pylist())
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            x = compress(ids, np.cumsum(counts))
            values = [part.column("shard")[0].as_py(), block, start, part.column("doc_id").to_pylist(),
                      counts.tolist(), x["base"]]
            values += [x[k].astype("<u4").tobytes() for k in ("rules", "lengths", "symbols", "starts")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, [
                    pa.int32(), pa.int32(), pa.int64(), pa.list_(part.column("doc_id").type), pa.list_(pa.int32()),
                    pa.int32(), *[pa.binary()] * 4])],
                ["shard", "block", "start", "doc_ids", "doc_tokens", "base", "rules", "rule_lengths", "symbols",
                 "doc_starts"])
            start, block = start + int(counts.sum()), block + 1

    ordered.mapInArrow(task, FILE_SCHEMA.format(id=kind)).write.option("compression", "zstd").parquet(path)


def read_stretch(block, index: int, first: int = 0, count: int | None = None) -> np.ndarray:
    """``count`` ids (by default all) of one document of a block (a row of the files), from
    its ``first`` on. The lengths of the symbols say which of them to expand."""
    symbols, starts, lengths, rules = (
        np.frombuffer(block[k], "<u4").astype(np.int64) for k in ("symbols", "doc_starts", "rule_lengths", "rules"))
    symbols, base = symbols[starts[index]:starts[index + 1]], block["base"]
    widths = np.ones(len(symbols), np.int64)
    made = symbols >= base
    widths[made] = lengths[symbols[made] - base]
    ends = np.cumsum(widths)
    stop = block["doc_tokens"][index] if count is None else min(first + count, block["doc_tokens"][index])
    if stop <= first:
        return symbols[:0]
    low, high = np.searchsorted(ends, first, side="right"), np.searchsorted(ends, stop) + 1
    skipped = ends[low] - widths[low]
    return expand(symbols[low:high], rules.reshape(-1, 2), base)[first - skipped:stop - skipped]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: doc_id, start (ids of all documents before it),
    n_tokens and the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    ship_package(spark)
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    id_type = to_arrow_type(files.schema["doc_ids"].dataType.elementType)

    def task(batches):
        for block in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            symbols, rules, lengths = (
                np.frombuffer(block[k], "<u4").astype(np.int64) for k in ("symbols", "rules", "rule_lengths"))
            ids = expand_block(symbols, rules.reshape(-1, 2), lengths, block["base"]).astype("<u4").tobytes()
            ends = np.cumsum([0, *block["doc_tokens"]])
            yield pa.RecordBatch.from_pydict({
                "shard": np.full(len(ends) - 1, block["shard"], np.int32), "doc_id": block["doc_ids"],
                "start": ends[:-1] + block["start"], "n_tokens": np.diff(ends),
                "ids_crc32": [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]},
                pa.schema([("shard", pa.int32()), ("doc_id", id_type), ("start", pa.int64()),
                           ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]))

    docs = files.mapInArrow(task, f"shard int, doc_id {kind}, start long, n_tokens long, ids_crc32 long")
    # One row for each shard: the ids in all shards before it.
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    sizes = files.groupBy("shard").agg(F.sum(tokens).alias("size"))
    before = sizes.select("shard", F.coalesce(F.sum("size").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return docs.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents to a new folder in the shared
    checkpoint folder and list the documents as read back from there."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(table_path(folder, "documents")), path, tokenizer_json(tokenizer_dir))
    return read_token_files(spark, path)
