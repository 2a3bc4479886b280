"""Load tokenizer files and encode a corpus, caching so each distinct word is tokenized once per Python worker."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crewlens.llm.workers import kept_between_tasks, to_utf8_bytes

WORD_BPE = "word_bpe_49k.json"

# Token ids are packed as bytes, one 32-bit integer per token, for compact storage and fast concatenation.
EncodeFn = Callable[[list[str]], list[bytes]]
ID_BYTES = 4

CACHE_BYTES = 128 << 20
_CACHE_ENTRY_BYTES = 130

# Normalizers and pre-tokenizers known to drop whitespace and never operate across it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# With that pipeline, punctuation after a letter always marks a word boundary, and the case of A-Z matters only
# before a possible combining character (U+0300 and above).
_PUNCTUATION_AFTER_LETTER = re.compile(rb"[!-/:-@](?<=[a-z].)")
_COMBINING_AFTER_CAPITAL = re.compile(rb"[\xcc-\xff](?<=[A-Z].)")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` JSON file. Serialized with the job, so executors do not need the file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, name: str = WORD_BPE, folder: str | None = None) -> "Vocabulary":
        """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def settings(self) -> dict:
        """Return the parsed tokenizer config."""
        return json.loads(self.definition)

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encodes_words_apart(self) -> bool:
        """Return whether encoding space-separated words independently is guaranteed to match encoding the full text."""
        settings = self.settings()
        return (
            (settings["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (settings["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(
                token["content"].split() == [token["content"]]
                for token in settings["added_tokens"]
            )
            and not settings["model"].get("dropout")
        )


class TextEncoder:
    """Encodes texts with ``encode_fn``, using a size-bounded per-word cache when the vocabulary allows it."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        encode_fn: EncodeFn,
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode = encode_fn
        self._by_word = vocabulary.encodes_words_apart()
        self._special = [
            token["content"].encode().lower()
            for token in vocabulary.settings()["added_tokens"]
        ]
        self._cache_bytes = cache_bytes
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        if not self._by_word:
            return _to_list_array(self._encoded(to_utf8_bytes(texts)))
        normalized = pa.array(
            [self._simplified(text) for text in to_utf8_bytes(texts)], pa.binary()
        )
        words = pc.ascii_split_whitespace(normalized.view(pa.string()))
        distinct = words.values.view(pa.binary()).dictionary_encode()
        ids_per_word = _to_list_array(
            self._cached(distinct.dictionary.to_numpy(zero_copy_only=False))
        ).take(distinct.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _encoded(self, texts: Iterable[bytes]) -> list[bytes]:
        return self._encode([text.decode(errors="replace") for text in texts])

    def _simplified(self, text: bytes) -> bytes:
        """Normalize text without changing its token ids. Where safe, ``Word`` and ``word,`` use cache key ``word``."""
        lowered = text.lower()
        if _COMBINING_AFTER_CAPITAL.search(text) or any(
            token in lowered for token in self._special
        ):
            return text
        return _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", lowered)

    def _cached(self, words: np.ndarray) -> list[bytes]:
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, word, ids in zip(
            cache_misses,
            words[cache_misses],
            self._encoded(words[cache_misses]),
            strict=True,
        ):
            packed_ids[i] = self._known[word] = ids
            self._known_bytes += len(word) + len(ids) + _CACHE_ENTRY_BYTES
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        while self._known_bytes > self._cache_bytes:
            word, ids = self._known.popitem()
            self._known_bytes -= len(word) + len(ids) + _CACHE_ENTRY_BYTES
        return packed_ids


@kept_between_tasks
def library_encoder(vocabulary: Vocabulary) -> TextEncoder:
    """Return the per-process encoder backed by the ``tokenizers`` library. It adds no special tokens."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = vocabulary.tokenizer()

    def encode(texts: list[str]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    return TextEncoder(vocabulary, encode)


def _to_list_array(packed_ids: list[bytes]) -> pa.ListArray:
    _, offsets, data = pa.array(packed_ids, pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(packed_ids) + 1) // ID_BYTES
    return pa.ListArray.from_arrays(offsets, np.frombuffer(data, np.int32, offsets[-1]))
