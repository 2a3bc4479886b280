"""Byte-pair encoding and decoding that match the output of the ``tokenizers`` library.

Merges are applied by :mod:`crewlens.llm.tokens.merging`. Only normalisation and pre-tokenization are delegated to the
library, since they depend on its Unicode tables. Encoding and decoding are narrow transformations with no shuffle.
"""

import re
from array import array
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from crewlens.llm.tokens.merging import MergeTable
from crewlens.llm.tokens.vocabulary import CACHE_BYTES, TextEncoder, Vocabulary
from crewlens.llm.workers import kept_between_tasks, map_slices

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode each text as token ids without truncation. Null or empty text returns an empty list.

    No special tokens are added, but any that appear in the text are encoded to their ids.
    """
    _require_plain_bpe(vocabulary)
    return map_slices(
        lambda texts: _get_encoder(vocabulary).ids(texts), text, TOKEN_IDS_TYPE
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. Null is treated as an empty list; unknown ids are skipped."""
    _require_plain_bpe(vocabulary)
    return map_slices(
        lambda id_lists: _get_decoder(vocabulary)(id_lists), ids, pa.string()
    )


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of the ``ids`` from :func:`encode` and their ``decoded`` text, using a single Python UDF."""
    _require_plain_bpe(vocabulary)
    result_type = pa.struct({"ids": TOKEN_IDS_TYPE, "decoded": pa.string()})

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(vocabulary).ids(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_decoder(vocabulary)(ids)], fields=list(result_type)
        )

    return map_slices(encode_and_decode, text, result_type)


class RankArrayEncoder:
    """Splits texts into special tokens and words, then applies BPE merges to all words in one batch."""

    def __init__(self, vocabulary: Vocabulary):
        settings = vocabulary.settings()
        tokenizer = vocabulary.tokenizer()
        model = settings["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._token_ids = model["vocab"]
        self._merges = MergeTable(self._token_ids, merges)
        self._word_end = model.get("end_of_word_suffix") or ""
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: array("i", [token["id"]]).tobytes()
            for token in settings["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split

    def __call__(self, texts: list[str]) -> list[bytes]:
        words: list[list[int]] = []
        special_by_index, offsets = {}, [0]
        for text in texts:
            for segment in self._around_special(text):
                if segment in self._special:
                    special_by_index[len(words)] = self._special[segment]
                    words.append([])
                elif segment:
                    words += [
                        self._first_parts(word)
                        for word, _ in self._split(self._normalize(segment))
                    ]
            offsets.append(len(words))
        merged = self._merges.merge(words)
        for index, ids in special_by_index.items():
            merged[index] = ids
        return [b"".join(merged[start:end]) for start, end in pairwise(offsets)]

    def _first_parts(self, word: str) -> list[int]:
        symbols = [*word[:-1], word[-1] + self._word_end]
        return [
            token_id
            for token_id in map(self._token_ids.get, symbols)
            if token_id is not None
        ]


class Decoder:
    """Maps token ids back to text. If the tokenizer file has no decoder, the raw tokens are joined with spaces."""

    def __init__(self, vocabulary: Vocabulary):
        settings = vocabulary.settings()
        token_ids = settings["model"]["vocab"] | {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        char_to_byte = _byte_alphabet() if settings["decoder"] else {}
        tokens: list[bytes | None] = [None] * (max(token_ids.values()) + 1)
        for token, token_id in token_ids.items():
            tokens[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        self._tokens = pa.array(tokens, pa.binary())
        self._separator = b"" if settings["decoder"] else b" "

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        id_lists = id_lists.fill_null([])
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        if tokens.null_count:
            is_known = pa.concat_arrays([pa.array([False]), tokens.is_valid()]).cast(
                pa.int32()
            )
            offsets = pc.cumulative_sum(is_known).take(offsets)
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@kept_between_tasks
def _get_encoder(vocabulary: Vocabulary) -> TextEncoder:
    # Reserve half of the worker's cache budget for the merge tables.
    return TextEncoder(vocabulary, RankArrayEncoder(vocabulary), CACHE_BYTES // 2)


@kept_between_tasks
def _get_decoder(vocabulary: Vocabulary) -> Decoder:
    return Decoder(vocabulary)


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping for byte-level BPE.

    Visible Latin-1 bytes represent themselves. The rest use consecutive code points starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _require_plain_bpe(vocabulary: Vocabulary) -> None:
    settings = vocabulary.settings()
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in added_tokens)
    ]
    if model["type"] != "BPE":
        unsupported.append(f"model {model['type']}")
    if settings["pre_tokenizer"] is None:
        unsupported.append("no pre-tokenizer")
    if settings["decoder"] and settings["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"decoder {settings['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"The tokenizer file is not plain BPE: {', '.join(unsupported)}"
        )
