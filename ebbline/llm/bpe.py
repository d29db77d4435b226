"""Byte-pair encoding and decoding of full texts, using a vocabulary with an end-of-word suffix.

The vocabulary is loaded once and serialized with the job; its size is independent of the corpus.
Each task deduplicates the words in a chunk of texts, applies the merges (see `bpe_merges`) and
gathers the tokens back into text order. No shuffle is required.
"""

import json
import os
import unicodedata
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.batches import to_list_array, list_lengths, map_texts, segmented_sum
from ebbline.llm.bpe_merges import MergeTable
from ebbline.llm.corpus import text_or_empty

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Larger chunks re-encode fewer repeated words; encoding a chunk of this size uses about 150 MB.
_CHUNK_BYTES = 4 << 20


def _byte_characters() -> list[str]:
    """Return the byte-to-character mapping used by byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]


def _expand_to_tokens(
    items: pa.ListArray, tokenize: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Replace each list item with its tokens, tokenizing each distinct item only once."""
    dict_array = items.flatten().dictionary_encode()
    tokens = tokenize(dict_array.dictionary).take(dict_array.indices)
    return to_list_array(
        tokens.flatten(), segmented_sum(list_lengths(tokens), list_lengths(items))
    )


class Vocabulary:
    """A lowercasing byte-level BPE with an end-of-word suffix, in ``tokenizers`` JSON format."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        normalizers = (spec["normalizer"] or {}).get("normalizers", ())
        suffix = model.get("end_of_word_suffix")
        if not suffix or [step["type"] for step in normalizers] != [
            "NFC",
            "Replace",
            "Lowercase",
        ]:
            raise ValueError(
                "only lower-casing vocabularies that mark word ends are supported"
            )
        ids = model["vocab"]
        byte_chars = _byte_characters()
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._words = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self._inner = np.array([ids[char] for char in byte_chars], np.int32)
        self._final = np.array([ids[char + suffix] for char in byte_chars], np.int32)
        self._merges = MergeTable(
            [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        )

        tokens = sorted(ids | self._special, key=(ids | self._special).get)
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        self._names = pa.array(tokens)
        self._bytes = pa.array(
            [
                token.replace(suffix, " ").translate(char_to_byte).encode("latin-1")
                for token in tokens
            ]
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a vocabulary file, defaulting to `DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def _split(self, chunk: str) -> list[str]:
        """Pre-tokenize a string without spaces into special tokens and normalized words."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        words = []
        for part in self._specials.split(chunk):
            if part in self._special:
                words.append(part)
            else:
                # The vocabulary lowercases per character, without Python's final-sigma rule.
                normalized = (
                    unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                )
                words += self._words.findall(normalized)
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        raw_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        symbols = self._inner[raw_bytes]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final[raw_bytes[last_indices]]
        tokens, counts = self._merges.apply(symbols, lengths)

        # Regular words never collide with special tokens: the pre-tokenizer regex splits those up.
        special_indices = pc.index_in(words, pa.array(list(self._special), words.type))
        word_indices = pa.array(
            np.arange(len(words), dtype=np.int32) + len(self._special)
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        lookup = pa.concat_arrays(
            [special_ids, to_list_array(pa.array(tokens), counts)]
        )
        return lookup.take(pc.coalesce(special_indices, word_indices))

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        word_lists = [self._split(chunk) for chunk in chunks.to_pylist()]
        words = pa.array(chain.from_iterable(word_lists), pa.string())
        return _expand_to_tokens(
            to_list_array(words, np.fromiter(map(len, word_lists), int)),
            self._encode_words,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens are recognized but never added."""
        return _expand_to_tokens(pc.ascii_split_whitespace(texts), self._encode_chunks)

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode ids to space-separated token strings, matching the output of ``tokenizers``."""
        return pc.binary_join(
            to_list_array(self._names.take(ids.flatten()), list_lengths(ids)), " "
        )

    def restore(self, ids: pa.Array) -> pa.Array:
        """Decode ids to readable text: normalized words separated by single spaces."""
        raw_bytes = pc.binary_join(
            to_list_array(self._bytes.take(ids.flatten()), list_lengths(ids)), b""
        )
        texts = [
            value.decode(errors="replace").removesuffix(" ")
            for value in raw_bytes.to_pylist()
        ]
        return pa.array(texts, pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation.

    Null, empty and blank texts produce no tokens. Every row is encoded, including duplicates.
    Other columns pass through unchanged; an existing ``token_ids`` column is overwritten.
    """
    ids = map_texts(text_or_empty(), vocabulary.encode, "array<int>", _CHUNK_BYTES)
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary, readable: bool = False) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, overwriting any existing one.

    Uses `Vocabulary.restore` if ``readable`` is set, otherwise `Vocabulary.spell`. Null lists
    decode to an empty string and null ids are skipped. An out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.restore(ids) if readable else vocabulary.spell(ids)

    ids = F.coalesce(F.array_compact("token_ids"), F.array().cast("array<int>"))
    return df.withColumn("decoded", decode_ids(ids))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through one Python worker."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.spell(ids)], ["token_ids", "decoded"]
        )

    return_type = "struct<token_ids: array<int>, decoded: string>"
    result = map_texts(text_or_empty(), encode_and_decode, return_type, _CHUNK_BYTES)
    return docs.withColumns({"token_ids": result.token_ids, "decoded": result.decoded})
