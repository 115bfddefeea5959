"""Convert a SentencePiece model file to an equivalent tokenizer built from `tokenizers` components.

Unigram models keep their scores. BPE models store no merges, so these are derived: any two pieces that concatenate to
a third form a merge, ranked by the third piece's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from io import BytesIO
from struct import unpack
from typing import NamedTuple

import numpy as np
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from acuity.errors import DataError

SPACE_MARKER = "▁"

# Field numbers and enum values of the public SentencePiece model format.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_ALGORITHM = 3
TRAINER_SPACE_AS_SUFFIX = 24
TRAINER_BYTE_FALLBACK = 35
TRAINER_UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# Protobuf wire types.
VARINT, FIXED64, DELIMITED, FIXED32 = 0, 1, 2, 5

# A unigram score low enough that a byte piece is never selected for text that literally contains its name.
FALLBACK_SCORE = -1000.0


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A converted model: the tokenizer's JSON `definition` and the piece type of each token id (`kinds`).

    `plain_prefix` is the prefix added to each text if the normaliser only marks spaces, and None otherwise.
    `by_word` is true if encoding each word separately, with its leading markers, gives the same ids as the whole text.
    """

    definition: str
    kinds: np.ndarray
    plain_prefix: str | None
    by_word: bool


def convert_sentencepiece_model(model_bytes: bytes) -> PieceModel:
    """Convert a serialised unigram or BPE model. Raises `DataError` for other model types or space-marking schemes."""
    pieces = []
    specs = {MODEL_TRAINER: {}, MODEL_NORMALIZER: {}}
    for field_number, message in _fields(model_bytes):
        if field_number == MODEL_PIECES:
            piece = dict(_fields(message))
            (score,) = unpack("<f", piece.get(PIECE_SCORE, bytes(4)))
            pieces.append(
                Piece(piece[PIECE_TEXT].decode(), score, piece.get(PIECE_KIND, NORMAL))
            )
        elif field_number in specs:
            specs[field_number].update(_fields(message))
    trainer_spec = specs[MODEL_TRAINER]
    normalizer_spec = specs[MODEL_NORMALIZER]
    kinds = [piece.kind for piece in pieces]
    if UNKNOWN not in kinds or trainer_spec.get(TRAINER_ALGORITHM, UNIGRAM) not in (
        UNIGRAM,
        BPE,
    ):
        raise DataError("not a SentencePiece unigram or BPE model")
    if (
        trainer_spec.get(TRAINER_SPACE_AS_SUFFIX)
        or not normalizer_spec.get(ESCAPE_SPACES, True)
        or UNUSED in kinds
    ):
        raise DataError(
            "models with unused pieces, or without a space marker before each word, are not supported"
        )

    tokenizer = Tokenizer(
        _build_tokenizer_model(pieces, trainer_spec, kinds.index(UNKNOWN))
    )
    tokenizer.normalizer = _build_normalizer(normalizer_spec)
    if user_symbols := sorted(
        (piece.text for piece in pieces if piece.kind == USER_DEFINED),
        key=len,
        reverse=True,
    ):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex("|".join(map(re.escape, user_symbols))), "isolated"
        )
    strip_prefix = (
        [decoders.Replace(Regex(rf"\A{SPACE_MARKER}"), "")]
        if normalizer_spec.get(DUMMY_PREFIX, True)
        else []
    )
    base_decoders = [decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(
        [
            *base_decoders,
            *strip_prefix,
            decoders.Metaspace(SPACE_MARKER, prepend_scheme="never"),
        ]
    )
    has_rules = normalizer_spec.get(CHARACTER_MAP) or normalizer_spec.get(
        SQUEEZE_SPACES, True
    )
    prefix = SPACE_MARKER if strip_prefix else ""
    by_word = not has_rules and _is_word_bounded_bpe(pieces, trainer_spec)
    return PieceModel(
        tokenizer.to_str(),
        np.array(kinds, np.uint8),
        None if has_rules else prefix,
        by_word,
    )


def _is_word_bounded_bpe(pieces: list[Piece], trainer_spec: dict) -> bool:
    """Return whether the model is a BPE with full byte fallback, no user-defined symbols and no cross-word pieces."""
    kinds = [piece.kind for piece in pieces]
    return (
        trainer_spec.get(TRAINER_ALGORITHM) == BPE
        and bool(trainer_spec.get(TRAINER_BYTE_FALLBACK))
        and kinds.count(BYTE) == 256
        and USER_DEFINED not in kinds
        and not any(
            re.search(f" |[^{SPACE_MARKER}]{SPACE_MARKER}", piece.text)
            for piece in pieces
        )
    )


def _build_normalizer(spec: dict) -> normalizers.Normalizer:
    """Build the normaliser: apply the character map, remove extra spaces, add the dummy prefix and escape spaces."""
    steps = (
        [normalizers.Precompiled(spec[CHARACTER_MAP])]
        if spec.get(CHARACTER_MAP)
        else []
    )
    if spec.get(SQUEEZE_SPACES, True):
        steps += [
            normalizers.Replace(Regex(" {2,}"), " "),
            normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""),
        ]
    if spec.get(DUMMY_PREFIX, True):
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])


def _build_tokenizer_model(
    pieces: list[Piece], trainer_spec: dict, unknown_id: int
) -> models.Model:
    # Normalised text has no plain spaces, so it can never match a control token or the default unknown token.
    tokens = [
        f" {piece.text}" if piece.kind == CONTROL else piece.text for piece in pieces
    ]
    tokens[unknown_id] = trainer_spec.get(
        TRAINER_UNKNOWN_SURFACE, " ⁇ ".encode()
    ).decode()
    byte_fallback = bool(trainer_spec.get(TRAINER_BYTE_FALLBACK))
    if trainer_spec.get(TRAINER_ALGORITHM, UNIGRAM) == UNIGRAM:
        scores = [
            FALLBACK_SCORE if piece.kind == BYTE else piece.score for piece in pieces
        ]
        return models.Unigram(
            list(zip(tokens, scores, strict=True)), unknown_id, byte_fallback
        )
    return models.BPE(
        {token: token_id for token_id, token in enumerate(tokens)},
        _derive_bpe_merges(pieces),
        unk_token=tokens[unknown_id],
        fuse_unk=True,
        byte_fallback=byte_fallback,
        ignore_merges=any(piece.kind == USER_DEFINED for piece in pieces),
    )


def _derive_bpe_merges(pieces: list[Piece]) -> list[tuple[str, str]]:
    """Return merges by descending score. Ties favour the longer left part, as SentencePiece merges leftmost first."""
    scores = {piece.text: piece.score for piece in pieces if piece.kind == NORMAL}
    splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    return sorted(
        merges, key=lambda merge: (-scores[merge[0] + merge[1]], -len(merge[0]))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_bytes(size: int) -> bytes:
        if size > len(message) - stream.tell():
            raise DataError("the SentencePiece model is cut off")
        return stream.read(size)

    def read_varint() -> int:
        value = shift = 0
        while (byte := read_bytes(1)[0]) & 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return value | byte << shift

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in (VARINT, FIXED64, DELIMITED, FIXED32):
            raise DataError("not a SentencePiece model")
        yield field_number, (
            read_varint()
            if wire_type == VARINT
            else read_bytes({FIXED64: 8, FIXED32: 4}.get(wire_type) or read_varint())
        )
