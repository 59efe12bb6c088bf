import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from firmgraph.llm import sentence_pieces


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=_path())


@pytest.fixture(scope="module")
def coder():
    return sentence_pieces.PieceCoder(sentence_pieces.read_model(_path()))


def _varint(n):
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + _varint(n >> 7)


def _with_rules(rule_name, dummy_prefix, trim_spaces):
    """The vocabulary with one of the library's own character maps."""
    spec = dict(sentence_pieces._fields(
        sentencepiece.SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()))
    body = b"\x12" + _varint(len(spec[2])) + spec[2] + bytes([0x18, dummy_prefix, 0x20, trim_spaces, 0x28, 1])
    with open(_path(), "rb") as file:
        return file.read() + b"\x1a" + _varint(len(body)) + body  # a later field wins over an earlier one


ODD_TEXTS = ["", " ", "   ", "\n \nb", "two  spaces\t\n end ", " lead", "▁", "a▁b", "　wide\x1cspace\x85", "a" * 3000,
             "ab" * 700 + "é" * 600, "日本語のテキスト" * 90, "😀🏳️‍🌈 𓀀", "<s> </s> <0x41> <unk>", "x\x00y", " " * 500,
             "ｆｕｌｌ ㍍ ① ﬁ é ½  ​ x", "ﷺ ﷺ", "̈́́"]


def _spans(library, text):
    return [(p.id, p.begin, p.end) for p in library.encode(text.encode(), return_type="proto").pieces]


def test_pieces_and_spans_equal_the_library(library, coder):
    for text in ODD_TEXTS:
        ids, starts, ends = (x.tolist() for x in coder.encode(text))
        assert list(zip(ids, starts, ends)) == _spans(library, text), text[:40]
        assert coder.decode(ids) == library.decode(ids), text[:40]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("dummy_prefix, trim_spaces", [(1, 1), (1, 0), (0, 1), (0, 0)])
def test_character_maps_equal_the_library(rules, dummy_prefix, trim_spaces):
    serialized = _with_rules(rules, dummy_prefix, trim_spaces)
    library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    coder = sentence_pieces.PieceCoder(sentence_pieces.parse_model(serialized))
    assert len(coder.model.rules) > 1000
    for text in ODD_TEXTS:
        ids, starts, ends = (x.tolist() for x in coder.encode(text))
        assert list(zip(ids, starts, ends)) == _spans(library, text), text[:40]
        assert coder.decode(ids) == library.decode(ids), text[:40]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\t thequickabcé漢1!ﬁ́▁𓀀"), max_size=80),
       st.lists(st.integers(0, 31999) | st.integers(3, 258), max_size=12))
def test_any_text_and_any_ids(library, coder, text, ids):
    assert coder.encode(text)[0].tolist() == library.encode(text)
    assert coder.decode(ids) == library.decode(ids)


def test_other_models_are_refused():
    with pytest.raises(ValueError):
        sentence_pieces.parse_model(b"\x0a\x05\x0a\x03abc")


def test_round_trip_with_odd_rows(spark, library):
    rows = [(1, "Ação e reação", "x"), (2, None, "y"), (2, "", None), (None, "same", "z"), (4, "same", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")  # ids: an extra column of that name
    out = sentence_pieces.decode(sentence_pieces.encode(docs, _path()), _path()).collect()
    got = sorted(((r.doc_id, r.decoded, r.ids) for r in out), key=str)
    assert got == sorted(((i, t or "", library.encode(t or "")) for i, t, _ in rows), key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_pieces.decode(sentence_pieces.encode(docs, _path()), _path()).count() == 0


def test_digests(spark, tmp_path, library):
    texts = {1: "Uma frase  com ¼ e 𓀀.", 2: None, 3: "fim "}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in sentence_pieces.piece_digests(spark, str(tmp_path)).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        assert row.source_end == len((texts[row.doc_id] or "").encode())
