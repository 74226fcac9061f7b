import os
import zlib

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from eventide.llm import bpe, tokenfiles


def block_of(docs):
    ids = np.array([i for d in docs for i in d], "<i4")
    x = tokenfiles.compress(ids, np.cumsum([len(d) for d in docs]))
    return {"base": x["base"], "doc_tokens": [len(d) for d in docs], **{n: x[k].astype("<u4").tobytes() for n, k in (
        ("rules", "rules"), ("rule_lengths", "lengths"), ("symbols", "symbols"), ("doc_starts", "starts"))}}, x


@settings(max_examples=60, deadline=None)
@given(docs=st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=80), min_size=1, max_size=12))
def test_documents_round_trip(docs):
    block, x = block_of(docs)
    assert [tokenfiles.read_stretch(block, i).tolist() for i in range(len(docs))] == docs
    for first in range(0, 80, 7):
        assert [tokenfiles.read_stretch(block, i, first, 5).tolist() for i in range(len(docs))] == [
            d[first:first + 5] for d in docs]


def test_new_words_reach_the_library_in_one_call():
    words, calls = tokenfiles.LibraryWords(bpe.tokenizer_json()), []
    library = words.spaced_words

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(sorted(texts[0].split()))
            return library.encode_batch_fast(texts, **options)

    words.spaced_words = Counted()
    # Made-up texts: punctuation, special tokens in both cases, other scripts, white space.
    texts = ["one two, two. two.. (one), it's 12. ", None, "", "ONE<|endoftext|>'s <|ENDOFTEXT|> x", "été\tl'été,\n\nété. ",
             "我们, 12² a_. b", " ,. . ,", "one " * 500]
    ids, counts = words.encode_all(texts)
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want
    assert len(calls) == 1 and calls[0].count("one") == calls[0].count("two") == 1
    words.encode_all(texts)
    assert len(calls) == 1


def test_runs_of_one_id_get_smaller():
    docs = [[7] * 1001, [7] * 64, [3, 7, 7, 7, 3] * 30]
    block, x = block_of(docs)
    assert [tokenfiles.read_stretch(block, i).tolist() for i in range(3)] == docs
    assert len(x["symbols"]) < sum(map(len, docs)) / 10


def test_repeated_text_gets_smaller():
    docs = [[5, 6, 7, 8] * 50 + [1]] * 20
    _, x = block_of(docs)
    assert len(x["symbols"]) < sum(map(len, docs)) / 3
    assert x["lengths"].max() >= 4


def test_files(spark, tmp_path):
    # Made-up documents: odd texts, repeated ids, out of order.
    texts = {5: "the cat the cat the cat " * 40, 1: None, 3: "", 2: "Hi<|endoftext|>!", 9: "x" * 5000, 7: "ñandú 12"}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, start int")
    tokenfiles.write_token_files(docs, str(tmp_path / "t"), bpe.tokenizer_json())
    got = sorted(map(tuple, tokenfiles.read_token_files(spark, str(tmp_path / "t")).collect()))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    want, start = [], 0
    for k in sorted(texts):
        ids = [*library.encode(texts[k] or "", add_special_tokens=False).ids, 1]
        want.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_ids_of_other_types_and_repeated_rows(spark, tmp_path):
    for kind in ("smallint", "string", "decimal(20,0)"):
        docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "c"), (1, None)], "doc_id int, text string")
        path = str(tmp_path / kind[:3])
        tokenfiles.write_token_files(docs.selectExpr(f"cast(doc_id as {kind}) doc_id", "text"), path, bpe.tokenizer_json())
        rows = tokenfiles.read_token_files(spark, path).orderBy("start").collect()
        assert [None if r.doc_id is None else int(r.doc_id) for r in rows] == [None, 1, 3, 3]
        assert rows[2].ids_crc32 == rows[3].ids_crc32


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tokenfiles.write_token_files(docs, str(tmp_path / "t"), bpe.tokenizer_json())
    assert tokenfiles.read_token_files(spark, str(tmp_path / "t")).count() == 0
