"""Vocabulary loading and batch tokenization."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

from acuity.llm.arrays import sizes_to_offsets
from acuity.llm.words import WordSpans
from acuity.sources.files import read_bytes

ID_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization regex, and the bytes that its vocabulary files store without remapping.
BYTE_LEVEL_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# tiktoken slows down or fails on words and whitespace runs much longer than this.
MAX_FAST_PATH_WORD_BYTES = 2000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a file from the submitting machine or, given a URI, any filesystem Spark can access. Tasks receive a copy."""
    return read_bytes(spark, path) if "://" in path else Path(path).read_bytes()


def load_tokenizer(definition: str, threads: int = 1) -> Tokenizer:
    """Build a tokenizer inside a task. `tokenizers` sizes its thread pool only once per worker, on first use."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes texts with a `tokenizers` definition, without adding special tokens or truncating.

    Plain byte-level BPE models use tiktoken as a fast path, which produces the same ids five times as fast. Other
    tokenizer types, and texts containing an added token or a very long word, fall back to the `tokenizers` library.
    """

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        self.added = [token["content"] for token in config.get("added_tokens") or []]
        self.ranks = _byte_level_ranks(config)
        self._quick = self._general = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts and return their token ids as a ragged array."""
        words = WordSpans(texts)
        boundaries = np.sort(np.concatenate([words.starts, words.text_bounds]))
        long_word_starts = boundaries[:-1][
            np.diff(boundaries) > MAX_FAST_PATH_WORD_BYTES
        ]
        long_word_rows = set(
            np.searchsorted(words.text_bounds, long_word_starts, "right") - 1
        )
        ids = [
            self._encode(text, i in long_word_rows)
            for i, text in enumerate(texts.to_pylist())
        ]
        return np.concatenate(ids, dtype=ID_TYPE), sizes_to_offsets(
            [len(row_ids) for row_ids in ids]
        )

    def _encode(self, text: str, has_long_word: bool) -> np.ndarray:
        if (
            has_long_word
            or not self.ranks
            or any(token in text for token in self.added)
        ):
            self._general = self._general or load_tokenizer(self.definition)
            return np.array(
                self._general.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                ID_TYPE,
            )
        if self._quick is None:
            self._quick = Encoding(
                "bpe",
                pat_str=BYTE_LEVEL_PATTERN,
                mergeable_ranks=self.ranks,
                special_tokens={},
            )
        return self._quick.encode_to_numpy(text)


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids increase in merge order. Otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or definition.get("normalizer")
        or "merges" not in model
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    ):
        return None
    remapped_bytes = (byte for byte in range(256) if byte not in VISIBLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in VISIBLE_BYTES} | {
        chr(code): byte for code, byte in enumerate(remapped_bytes, 256)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    vocabulary = model["vocab"]
    if not char_to_byte.keys() <= vocabulary.keys() or np.any(
        np.diff([vocabulary[token] for token in merged_tokens]) <= 0
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in (*char_to_byte, *merged_tokens)
    }
