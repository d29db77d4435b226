"""Tests that BPE encoding and decoding match the ``tokenizers`` library."""

import os
import random
import sys
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbline.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    get_physical_plan,
    sha256,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )


def assert_same_encoding(vocabulary, reference_tokenizer, texts: list[str]) -> None:
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    for text, token_ids, decoded in zip(
        texts, encoded.to_pylist(), vocabulary.spell(encoded).to_pylist()
    ):
        assert (
            token_ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), ascii(text)
        assert decoded == reference_tokenizer.decode(
            token_ids, skip_special_tokens=False
        )


def test_encodes_special_tokens_contractions_and_long_words(vocabulary, library):
    rng = random.Random(1)
    texts = [
        "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
        "it's I'LL we'd 'tis ''s x'S 12,345.6 ½ Ⅷ",
        *(
            "".join(rng.choices("aethnrs", k=length))
            for length in (63, 64, 65, 66, 30_000)
        ),
        *(
            char * length
            for char in "a!é"
            for length in (2, 3, 31, 32, 33, 64, 65, 1001)
        ),
    ]
    assert_same_encoding(vocabulary, library, texts + EDGE_CASE_TEXTS[1:])


def test_encodes_all_assigned_unicode_characters(vocabulary, library):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    words = [f"a{char}1" for char in assigned]
    texts = [" ".join(words[start : start + 50]) for start in range(0, len(words), 50)]
    assert_same_encoding(vocabulary, library, texts)


@settings(deadline=None, derandomize=True)
@given(texts=st.lists(st.text(st.characters(max_codepoint=0x52F)), max_size=4))
def test_encodes_arbitrary_texts(vocabulary, library, texts):
    assert_same_encoding(vocabulary, library, texts)


def test_edge_case_rows_round_trip_to_normalized_text(spark, vocabulary, library):
    docs = make_edge_case_documents(spark)
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary, readable=True)
    assert result.columns == [*docs.columns, "token_ids", "decoded"]
    rows = result.collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        normalized = library.normalizer.normalize_str(row.text or "")
        assert row.decoded.replace(" ", "") == normalized.replace(" ", "")


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.round_trip(make_documents(spark, []), vocabulary).collect() == []


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_document_tokens_computes_digests_in_single_pass(spark, small_dir, library):
    expected = []
    for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        ids = library.encode(doc.text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc.doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    result = queries.document_tokens(spark, small_dir)
    assert sorted(result.collect()) == sorted(expected)
    assert get_physical_plan(result).count(
        "convert_batches"
    ) == 1 and "Exchange" not in get_physical_plan(result)
