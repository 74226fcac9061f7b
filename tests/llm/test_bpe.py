import os
from hashlib import sha256

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from eventide.llm import bpe, tokenfiles


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


@pytest.fixture(scope="module", params=[bpe.WordBpe, tokenfiles.LibraryWords])
def own(request):
    return request.param(bpe.tokenizer_json())


# Made-up texts with odd characters, control strings and very long words.
TEXTS = [None, "", "  \n", "Don't  STOP,it's", "a<|endoftext|>b <|STARTOFTEXT|> <|startoftext|>",
         "ΣΣ İI ﬁne éé", "x\x1c\x1dy\x85z　w", "ab" * 20_000,
         "漢字 \U0001f600\U0001f3fd 12345 ١٢ ՘,", "ñ" * 50, "!!!​... ."]


def check(own, library, text):
    want = library.encode(text or "", add_special_tokens=False).ids
    got = bpe.np.frombuffer(own.encode(text), "<i4")
    assert got.tolist() == want
    assert own.decode(got) == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("text", TEXTS)
def test_ids_equal_the_library(own, library, text):
    check(own, library, text)


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.one_of(st.characters(codec="utf-8", max_codepoint=0x4FF), st.sampled_from(" '.<|>strevmld\n"),
                              st.characters(codec="utf-8", categories=["L", "N", "P", "Z", "M"], max_codepoint=0x3000)
                              .filter(lambda c: c.isprintable() or c.isspace()))))
def test_random_texts(own, library, text):
    check(own, library, text)


def test_table(spark, library):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)] + [(0, "again", 5)],
                                 "doc_id long, text string, ids int")
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256)
           for r in bpe.digests(bpe.encode_texts(docs, bpe.tokenizer_json())).collect()}
    want = set()
    for i, t in [*enumerate(TEXTS), (0, "again")]:
        ids = library.encode(t or "", add_special_tokens=False).ids
        want.add((i, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                  sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert got == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(docs, bpe.tokenizer_json()).count() == 0
