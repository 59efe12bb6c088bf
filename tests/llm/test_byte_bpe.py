import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from firmgraph.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _ids(packed):
    return np.frombuffer(packed, dtype="<u4").tolist()


ODD_TEXTS = ["", " ", "\n \nb", "two  spaces\t\n end ", "I'll can't 's", "　wide\x1cspace\x85", "a" * 5000,
             "ab" * 700 + "é" * 600, "日本語のテキスト" * 90, "😀🏳️‍🌈", "<|endoftext|>", "x" * 513]


def test_ids_equal_the_tokenizer_library(ranks, library):
    coder = byte_bpe.ByteBpe(ranks)
    assert [_ids(p) for p in coder.encode(ODD_TEXTS)] == [library.encode_ordinary(t) for t in ODD_TEXTS]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\t\r'sltdabcé漢1!\x0b\x1c"), max_size=80))
def test_any_mix_of_spaces_and_words(text):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))
    coder = byte_bpe._coder(ranks, byte_bpe.SPLIT_PATTERN)
    want = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert _ids(coder.encode([text])[0]) == want.encode_ordinary(text)


def test_round_trip_with_odd_rows(spark, ranks, library):
    rows = [(1, "Ação e reação", "x"), (2, None, "y"), (2, "", None), (None, "same", "z"), (4, "same", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")  # ids: an extra column of that name
    out = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    key = lambda r: (str(r[0]), r[1])
    got = sorted(((r.doc_id, bytes(r.decoded).decode(), _ids(r.ids)) for r in out), key=key)
    want = sorted(((i, t or "", library.encode_ordinary(t or "")) for i, t, _ in rows), key=key)
    assert got == want


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).count() == 0


def test_job_digests(spark, tmp_path, library):
    spark.createDataFrame([(7, "hello  world")], "doc_id long, text string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    row = byte_bpe.token_digests(spark, str(tmp_path)).collect()[0]
    ids = np.array(library.encode_ordinary("hello  world"), dtype="<u4").tobytes()
    assert (row.n_tokens, row.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
    assert row.decoded_sha256 == hashlib.sha256(b"hello  world").hexdigest()
