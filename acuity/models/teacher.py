"""The interface that labelling jobs require of a binary urgency model, and a built-in lexicon-based implementation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa

from acuity.functions.terms import Analyzer
from acuity.functions.text import SPECIAL_TOKENS

# Maps a batch of texts to one list of {"label": ..., "score": ...} per text.
Scorer = Callable[[list[str]], Sequence[Sequence[Mapping[str, Any]]]]

# Maps a batch of texts to their untruncated token counts, including special tokens.
TokenCounter = Callable[[list[str]], Sequence[int]]

# Maps a text column and a token limit to each text's untruncated token count and label scores (null for a null text).
ColumnReader = Callable[[pa.Array, int], tuple[np.ndarray, pa.Array]]

LEXICON_TEACHER_NAME = "teacher-v2"

# The total cue weight at which the lexicon teacher's confidence is 75%.
CUE_SCALE = 20


@dataclass(frozen=True)
class Teacher:
    """A labelling model that is loaded inside Spark tasks.

    `load_model` takes the maximum length in tokens. Without `load_tokenizer`, lengths are counted in word tokens.
    `name` is recorded on every labelled row, and a resumed run keeps only rows with the same name. A teacher that can
    count tokens and score a whole Arrow column in one call may provide `read_column`, which labelling then prefers.
    """

    name: str
    load_model: Callable[[int], Scorer]
    load_tokenizer: Callable[[], TokenCounter] | None = None
    read_column: ColumnReader | None = None


def build_lexicon_teacher(
    cue_weights: Mapping[str, int], name: str = LEXICON_TEACHER_NAME
) -> Teacher:
    """Build a teacher that sums the cue weights of the tokens within its length limit. It has no clinical meaning."""

    def score_column(texts: pa.Array, max_length: int) -> tuple[np.ndarray, pa.Array]:
        row_ids, word_ids, words = Analyzer().words(texts)
        n_words = np.bincount(row_ids, minlength=len(texts))
        within_limit = (
            np.arange(len(row_ids)) - (np.cumsum(n_words) - n_words)[row_ids]
            < max_length - SPECIAL_TOKENS
        )
        word_weights = np.array(
            [cue_weights.get(word, 0) for word in words.to_pylist()], float
        )
        total_weight = np.bincount(
            row_ids, word_weights[word_ids] * within_limit, len(texts)
        )
        scale = np.abs(total_weight) + CUE_SCALE
        scores = np.column_stack([scale + total_weight, scale - total_weight]) / (
            2 * scale[:, None]
        )
        labels = pa.array(["LABEL_1", "LABEL_0"] * len(texts), pa.string())
        label_scores = pa.StructArray.from_arrays(
            [labels, scores.ravel()], ["label", "score"]
        )
        offsets = pa.array(range(0, len(label_scores) + 1, 2), pa.int32())
        return n_words + SPECIAL_TOKENS, pa.ListArray.from_arrays(
            offsets, label_scores, mask=texts.is_null()
        )

    def load_model(max_length: int) -> Scorer:
        return lambda texts: score_column(pa.array(texts, pa.string()), max_length)[
            1
        ].to_pylist()

    return Teacher(name, load_model, read_column=score_column)
