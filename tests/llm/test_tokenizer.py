"""Word-by-word encoding matches full-text encoding by the `tokenizers` library."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from stayrisk.llm import tokenizer
from stayrisk.llm.tokenizer import Vocabulary
from tests.llm.support import (
    make_edge_case_rows,
    reference_encodings,
    read_stored_rows,
    tokenizer_path,
)

TEXT_FRAGMENTS = [
    "a",
    "Bc",
    "é",
    "я",
    "中",
    "😀",
    "1",
    "²",
    "'",
    "'s",
    "'ll",
    ".",
    "!!",
    " ",
    "  ",
    "\n",
]
TEXT_FRAGMENTS += [
    "\t",
    "\r\n",
    "\x1c",
    "\x00",
    "\u0085",
    " ",
    "　",
    "́",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.one_of(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    st.text(max_size=30),
)


def assert_encodings_equal(encoder, texts, expected):
    text_array = pa.array(texts, pa.string())
    ids = encoder.ids(text_array)
    spans = encoder.spans(text_array)
    assert [ids[i].tolist() for i in range(len(ids))] == [
        encoding.ids for encoding in expected
    ]
    actual_offsets = [list(map(tuple, spans[i].tolist())) for i in range(len(spans))]
    assert actual_offsets == [encoding.offsets for encoding in expected]


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return vocabulary.encoder(), Tokenizer.from_file(tokenizer_path())


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_encoding_matches_reference_on_arbitrary_text(encoders, texts):
    encoder, reference_tokenizer = encoders
    assert_encodings_equal(
        encoder,
        texts,
        reference_tokenizer.encode_batch(texts, add_special_tokens=False),
    )


def test_word_cache_eviction_does_not_change_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 50)
    assert vocabulary.splits_at_words
    encoder = vocabulary.encoder()
    for rows in read_stored_rows("documents", "doc_id", "text"), make_edge_case_rows():
        texts = [text or "" for _, text in rows]
        assert_encodings_equal(encoder, texts, reference_encodings(texts))


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    filename = "word_bpe_49k.json"
    texts = ["Hello,  World!", "", "It's ÉTÉ"]
    word_bpe_vocab = Vocabulary.load(tokenizer_path(filename))
    assert not word_bpe_vocab.splits_at_words
    assert_encodings_equal(
        word_bpe_vocab.encoder(), texts, reference_encodings(texts, filename)
    )


def test_special_tokens_can_be_encoded_as_plain_text(vocabulary):
    text_array = pa.array(["one<|endoftext|>two"])
    assert 50256 in vocabulary.encoder().ids(text_array).values
    assert (
        50256
        not in Vocabulary.load(specials_as_text=True).encoder().ids(text_array).values
    )


def test_load_reads_vocabulary_size_without_building_tokenizer(tmp_path, monkeypatch):
    unigram = Tokenizer(Unigram([("a", -1.0), ("b", -2.0)], 0))
    unigram.add_special_tokens(["<end>"])
    unigram.save(f"{tmp_path}/unigram.json")
    monkeypatch.delattr(tokenizer, "Tokenizer")
    for path in (
        tokenizer_path(),
        tokenizer_path("word_bpe_49k.json"),
        f"{tmp_path}/unigram.json",
    ):
        assert (
            Vocabulary.load(path).size
            == max(Tokenizer.from_file(path).get_vocab().values()) + 1
        )


def test_legacy_config_encodes_by_word_and_ignores_truncation(tmp_path):
    legacy_config = json.loads(Path(tokenizer_path()).read_bytes())
    texts = ["It's more than two tokens."]
    legacy_config["model"].pop("type", None)
    legacy_config["pre_tokenizer"].pop("use_regex", None)
    legacy_config["truncation"] = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "older.json").write_text(json.dumps(legacy_config))
    legacy_vocab = Vocabulary.load(str(tmp_path / "older.json"))
    assert legacy_vocab.splits_at_words
    assert_encodings_equal(legacy_vocab.encoder(), texts, reference_encodings(texts))
