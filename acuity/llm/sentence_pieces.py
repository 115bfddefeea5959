"""SentencePiece encoding and decoding using the `tokenizers` library.

`piece_model` converts a model file to a `tokenizers` definition once. Tasks then encode and decode whole texts in
multithreaded batches, with no shuffle. If the model's merges cannot cross word boundaries, each task encodes every
distinct word once and caches its ids.

Edge cases: a null or empty text produces no ids, and null or empty ids decode to an empty text. When decoding, null
and out-of-vocabulary ids map to the unknown piece. Rows are processed independently, regardless of id or length.
Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from array import array
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from acuity.llm.arrays import (
    Batches,
    sizes_to_offsets,
    binary_to_ragged,
    lists_to_ragged,
    slice_batches,
    sums,
    ragged_to_binary,
    ragged_to_lists,
)
from acuity.llm.documents import select_key_and_text
from acuity.llm.piece_model import (
    CONTROL,
    SPACE_MARKER,
    UNKNOWN,
    convert_sentencepiece_model,
)
from acuity.llm.tokens import load_tokenizer, read_vocabulary

# Threads per task. Set `spark.task.cpus` to match to avoid oversubscribing the cluster.
THREADS = 2

# Limits memory use: `tokenizers` allocates over 100 bytes per token in a batch.
BATCH_SIZE = 256 << 10

# Per-input overhead in `tokenizers` exceeds the cost of encoding one word, so words are sent in chunks of about this size.
RUN_BYTES = 512

# A task clears its word cache when the cached words and ids exceed this size.
KNOWN_WORDS_BYTES = 16 << 20


def encode_documents(
    docs: DataFrame, model_path: str, verify: bool = False, threads: int = THREADS
) -> DataFrame:
    """Tokenize each document and return `doc_id`, `n_tokens` and `ids`, without BOS or EOS tokens.

    `verify` adds two boolean columns. `parity` is true if the `sentencepiece` library produces the same ids.
    `round_trip` is true if the ids decode to exactly the original text, which is not possible when the model
    normalises the text or the text contains the space marker itself.
    """
    model_proto = read_vocabulary(docs.sparkSession, model_path)
    definition, _, plain_prefix, by_word = convert_sentencepiece_model(model_proto)

    def encode(batches: Batches) -> Batches:
        tokenizer = load_tokenizer(definition, threads)
        if plain_prefix is not None:
            # The built-in normaliser tracks every character's offset, which is slow when it only needs to replace spaces.
            tokenizer.normalizer = None
        encode_texts = (
            WordEncoder(tokenizer)
            if by_word
            else partial(_encode_full_texts, tokenizer)
        )
        reference = SentencePieceProcessor(model_proto=model_proto) if verify else None
        for batch in slice_batches(batches):
            marked_texts = texts = batch["text"].to_pylist()
            if plain_prefix is not None:
                marked_texts = [
                    text and plain_prefix + text.replace(" ", SPACE_MARKER)
                    for text in texts
                ]
            ids = encode_texts(pa.array(marked_texts, pa.string()))
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids": ids,
            }
            if verify:
                columns["parity"], columns["round_trip"] = _check_parity_and_round_trip(
                    texts, ids, reference, tokenizer
                )
            yield pa.record_batch(columns)

    verify_schema = ", parity boolean, round_trip boolean" if verify else ""
    return (
        select_key_and_text(docs)
        .drop("variant")
        .mapInArrow(
            encode, f"doc_id long, n_tokens long, ids array<int>{verify_schema}"
        )
    )


def decode_documents(
    encoded_df: DataFrame, model_path: str, threads: int = THREADS
) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into rows of `doc_id` and `text`.

    Control pieces are dropped. A sequence of byte pieces that is not valid UTF-8 decodes to one U+FFFD per byte.
    """
    definition, piece_types, *_ = convert_sentencepiece_model(
        read_vocabulary(encoded_df.sparkSession, model_path)
    )

    def decode(batches: Batches) -> Batches:
        tokenizer = load_tokenizer(definition, threads)
        for batch in slice_batches(batches, "ids", BATCH_SIZE):
            flat_ids, offsets = lists_to_ragged(batch["ids"])
            ids = flat_ids.fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(piece_types)),
                ids,
                np.argmax(piece_types == UNKNOWN),
            )
            keep_mask = piece_types[ids] != CONTROL
            ids, offsets = ids[keep_mask], sizes_to_offsets(sums(keep_mask, offsets))
            id_lists = [ids[start:end].tolist() for start, end in pairwise(offsets)]
            texts = tokenizer.decode_batch(id_lists, skip_special_tokens=False)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<long>")
    )
    return ids_df.mapInArrow(decode, "doc_id long, text string")


class WordEncoder:
    """Caching encoder for `by_word` models. Input texts must already have their spaces replaced by the space marker.

    Only cache misses are sent to the tokenizer. The word-to-ids cache is limited to about `max_bytes`.
    """

    def __init__(self, tokenizer: Tokenizer, max_bytes: int = KNOWN_WORDS_BYTES):
        self.tokenizer = tokenizer
        self.max_bytes = max_bytes
        # Marked texts contain no plain spaces and no piece merges with one, so its id can delimit the words in a chunk.
        self.space_id = tokenizer.model.tokenize(" ")[0].id
        self._forget()

    def __call__(self, marked_texts: pa.Array) -> pa.ListArray:
        words, word_offsets = _split_on_space_markers(marked_texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        ids, id_offsets = lists_to_ragged(self.ids.take(cache_indices))
        if self.words.nbytes + self.ids.nbytes > self.max_bytes:
            self._forget()
        return ragged_to_lists(ids, id_offsets[word_offsets])

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _places(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        # Building the hash table from the batch's words is cheaper than building it from the cache.
        matches = pc.index_in(self.words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        if len(missing := np.flatnonzero(cache_indices < 0)):
            cache_indices[missing] = len(self.words) + np.arange(len(missing))
            new_words = unique_words.take(missing)
            self.words, self.ids = pa.concat_arrays(
                [self.words, new_words]
            ), pa.concat_arrays([self.ids, self._merge(new_words)])
        return cache_indices

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = binary_to_ragged(words)
        delimited = np.insert(data, offsets[1:], ord(" "))
        starts = offsets[:-1] + np.arange(len(words))
        chunk_offsets = np.append(
            starts[np.diff(starts // RUN_BYTES, prepend=-1) > 0], len(delimited)
        )
        ids = (
            _encode_full_texts(
                self.tokenizer,
                ragged_to_binary(delimited, chunk_offsets).cast(pa.string()),
            )
            .flatten()
            .to_numpy()
        )
        space_indices = np.flatnonzero(ids == self.space_id)
        return ragged_to_lists(
            np.delete(ids, space_indices),
            np.append(0, space_indices - np.arange(len(words))),
        )


def _split_on_space_markers(marked_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts before each run of space markers and return a ragged array of words."""
    data, offsets = binary_to_ragged(marked_texts)
    first, second, third = marker = SPACE_MARKER.encode()
    marker_starts = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_starts] = True
    is_boundary[marker_starts + len(marker)] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged_to_binary(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = [
        array("I", encoding.ids)
        for batch in slice_batches([pa.record_batch({"text": texts})], size=BATCH_SIZE)
        for encoding in tokenizer.encode_batch_fast(
            batch["text"].to_pylist(), add_special_tokens=False
        )
    ]
    return ragged_to_lists(
        np.frombuffer(b"".join(ids), np.int32), sizes_to_offsets([*map(len, ids)])
    )


def _check_parity_and_round_trip(
    texts: list[str],
    ids: pa.ListArray,
    reference: SentencePieceProcessor,
    tokenizer: Tokenizer,
) -> tuple[list[bool], list[bool]]:
    """Check, for each full text, that `reference` produces the same ids and that the ids decode back to the text."""
    parity, round_trip = [], []
    for text, row_ids in zip(texts, ids, strict=True):
        token_ids = row_ids.values.to_numpy().tolist()
        parity.append(reference.encode(text) == token_ids)
        round_trip.append(
            tokenizer.decode(token_ids, skip_special_tokens=False) == text
        )
    return parity, round_trip
