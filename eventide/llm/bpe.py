"""Byte-pair encoding of texts and decoding of the ids.

The vocabulary comes from a tokenizer file in the JSON format of the
``tokenizers`` library and gives the same ids as that library. Each word is
merged over a doubly linked list of symbols; a priority queue yields the pair
with the lowest merge rank, and entries whose symbols have changed since are
skipped.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from eventide.llm.batches import map_documents
from eventide.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CACHE_WORDS = 1_000_000
CACHE_LENGTH = 64

# Below U+0500, Python and the tokenizers library agree on letters, digits and lower case.
PLAIN = re.compile("[\0-\u04ff]*\\Z")


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The content of a tokenizer file; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def merge(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merge adjacent symbols, lowest rank first and leftmost among equals."""
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    queue = [(rank, i) for i in range(n - 1)
             if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(queue)
    while queue:
        rank, i = heapq.heappop(queue)
        j = after[i]
        if not symbols[i] or j == n or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = ""
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(queue, (rank, i))
        h = before[i]
        if h >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(queue, (rank, h))
    return [s for s in symbols if s]


class WordBpe(dict):
    """Ids of normalized stretches between spaces, as 32-bit little-endian bytes, computed
    when first asked for. Short stretches and their words are kept, up to a bound."""

    def __init__(self, content: str):
        super().__init__()
        spec = json.loads(content)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] or not model["end_of_word_suffix"]:
            raise ValueError("a BPE tokenizer with word ends and without a decoder is needed")
        spec["truncation"] = spec["padding"] = None
        self.library = Tokenizer.from_str(json.dumps(spec))
        self.vocab = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i
                      for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.names = np.full(max([*self.vocab.values(), *self.special.values()]) + 1, "", object)
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.names[i] = token
        self.byte_names = _byte_names()

    def normal(self, text: str) -> str:
        """A text without special tokens as the tokenizer normalizes it."""
        if PLAIN.match(text):
            return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if " " in text:
            return " ".join(map(self.normal, text.split(" ")))
        return self.library.normalizer.normalize_str(text)

    def split(self, stretch: str) -> list[str]:
        """The words of a normalized stretch."""
        if PLAIN.match(stretch):
            return self.words(stretch)
        return [stretch[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(stretch)]

    def merged(self, word: str) -> list[int]:
        """Ids of a word whose bytes are written as the vocabulary writes them."""
        return [self.vocab[s] for s in merge([*word[:-1], word[-1] + self.suffix], self.ranks)]

    def __missing__(self, stretch: str) -> bytes:
        words = [stretch] if stretch.isascii() and stretch.isalpha() else self.split(stretch)
        if words == [stretch]:
            found = self.merged(stretch.encode().decode("latin-1").translate(self.byte_names))
            ids = struct.pack(f"<{len(found)}i", *found)
        else:
            ids = b"".join([self[word] for word in words])
        if len(stretch) <= CACHE_LENGTH:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[stretch] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.special):
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                            else self.encode_plain(part) for part in self.special_pattern.split(text))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens. No word spans white space."""
        return b"".join(map(self.__getitem__, self.normal(text).replace("\n", " ").split(" ")))

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.names[ids].tolist())


@lru_cache(maxsize=1)
def word_bpe(kind: type[WordBpe], content: str) -> WordBpe:
    """One encoder for all tasks of a Python worker, so that words are learnt once."""
    return kind(content)


def _byte_names() -> dict[int, str]:
    """How the vocabulary writes each byte: printable Latin-1 characters stand
    for themselves, the others follow from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


def encode_texts(docs: DataFrame, content: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode whole texts and decode the ids again.

    Gives one row per row of ``docs``: the id column, ``ids`` array<int> and
    ``decoded`` string. A null text counts as empty: no ids, an empty string.
    Other columns of ``docs`` are not read. ``content`` is a tokenizer file's
    content (see ``tokenizer_json``), which reaches executors as a broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def run(bpe, part):
        encoded = [bpe.encode(t) for t in part.column("c1").to_pylist()]
        ids = [np.frombuffer(e, "<i4") for e in encoded]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [part.column("c0"), pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(encoded), "<i4"))),
             pa.array(map(bpe.decode, ids), pa.string())], [id_column, "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_documents(docs, [id_column, text_column], run,
                         f"`{id_column}` {kind}, ids array<int>, decoded string", lambda: word_bpe(WordBpe, shared.value))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return digests(encode_texts(docs, tokenizer_json(tokenizer_dir)))


def digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the decimal ids and of the decoded text."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
