"""The lexicon used for text analysis: stop words and the built-in teacher's cue weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from acuity.errors import DataError
from acuity.settings import MAX_TERMS_IN_MEMORY


@dataclass(frozen=True)
class Lexicon:
    """Stop words and urgency cues. `cues` maps each word to its urgency weight; unlisted words have zero weight."""

    stop_words: tuple[str, ...]
    cues: dict[str, int]


def load_lexicon(lexicon_df: DataFrame) -> Lexicon:
    """Load a table of (word, is_stop, cue). It is part of a model's settings, so its size is bounded."""
    rows = lexicon_df.select("word", "is_stop", "cue").take(MAX_TERMS_IN_MEMORY + 1)
    if len(rows) > MAX_TERMS_IN_MEMORY:
        raise DataError(f"a lexicon holds at most {MAX_TERMS_IN_MEMORY} words")
    return Lexicon(
        stop_words=tuple(sorted(row.word for row in rows if row.is_stop)),
        cues={row.word: row.cue for row in rows if row.cue},
    )
