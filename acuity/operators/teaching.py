"""Teacher model inference in Spark tasks. Each task loads a model lazily and at most once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from acuity.functions.terms import Analyzer
from acuity.functions.text import SPECIAL_TOKENS
from acuity.models.teacher import Teacher, TokenCounter
from acuity.settings import LabelingSettings

SCORES_TYPE = pa.list_(pa.struct([("label", pa.string()), ("score", pa.float64())]))
TEACHER_OUTPUT_TYPE = pa.struct([("n_tokens", pa.int32()), ("scores", SCORES_TYPE)])

TOKENIZER_BATCH_SIZE = 1024

ArrayFunction = Callable[[pa.Array], pa.Array]


def tokenizer_count(
    text: Column | str, load_tokenizer: Callable[[], TokenCounter]
) -> Column:
    """Count the tokens in the untruncated text with a user-supplied tokenizer."""
    return _make_arrow_udf(lambda: _make_token_counter(load_tokenizer), pa.int32())(
        text
    )


def teacher_answer(
    text: Column | str, teacher: Teacher, settings: LabelingSettings
) -> Column:
    """Return the teacher's list of (label, score) for a text. Null texts skip inference and return null."""
    return _make_arrow_udf(lambda: _make_scorer(teacher, settings), SCORES_TYPE)(text)


def teacher_scores_and_token_count(
    text: Column | str, teacher: Teacher, settings: LabelingSettings
) -> Column:
    """Compute `n_tokens` and the teacher's `scores` in one UDF, so each text is serialized to Python only once."""

    def make_batch_fn() -> ArrayFunction:
        count_tokens = _make_token_counter(teacher.load_tokenizer)
        score = _make_scorer(teacher, settings)

        def count_and_score(texts: pa.Array) -> pa.Array:
            if teacher.read_column:
                n_tokens, scores = teacher.read_column(texts, settings.max_length)
            else:
                n_tokens = count_tokens(texts)
                scores = score(texts)
            return pa.StructArray.from_arrays(
                [pa.array(n_tokens, pa.int32()), scores],
                fields=list(TEACHER_OUTPUT_TYPE),
            )

        return count_and_score

    return _make_arrow_udf(make_batch_fn, TEACHER_OUTPUT_TYPE)(text)


def _make_arrow_udf(
    make_batch_fn: Callable[[], ArrayFunction], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make_batch_fn(), batches)

    return arrow_udf(apply, from_arrow_type(return_type))


def _make_scorer(teacher: Teacher, settings: LabelingSettings) -> ArrayFunction:
    return _make_batched_fn(
        lambda: teacher.load_model(settings.max_length),
        settings.batch_size,
        SCORES_TYPE,
    )


def _make_token_counter(
    load_tokenizer: Callable[[], TokenCounter] | None,
) -> ArrayFunction:
    if load_tokenizer is not None:
        return _make_batched_fn(load_tokenizer, TOKENIZER_BATCH_SIZE, pa.int32())
    return lambda texts: pa.array(
        Analyzer().word_counts(texts) + SPECIAL_TOKENS, pa.int32()
    )


def _make_batched_fn(
    load_model: Callable[[], Callable[[list[str]], Sequence]],
    batch_size: int,
    return_type: pa.DataType,
) -> ArrayFunction:
    """Build a function that runs a model on up to `batch_size` texts at a time, batched by length to reduce padding."""
    get_model = cache(load_model)

    def predict_in_batches(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        outputs = [None] * len(column)
        indices = sorted(
            (i for i, text in enumerate(texts) if text is not None),
            key=lambda i: len(texts[i]),
        )
        for start in range(0, len(indices), batch_size):
            batch_indices = indices[start : start + batch_size]
            for i, output in zip(
                batch_indices,
                get_model()([texts[i] for i in batch_indices]),
                strict=True,
            ):
                outputs[i] = output
        return pa.array(outputs, return_type)

    return predict_in_batches
