"""Unicode-aware text expressions. Each function takes a column name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from acuity.functions.sql import literal, is_in

# All Unicode whitespace characters, the highest being U+3000. By default, Spark's `trim` removes only U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

WORD_PATTERN = r"[\p{L}\p{N}_]+"
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# The teacher model adds a start and an end token to each text, and both count towards its maximum length.
SPECIAL_TOKENS = 2


def strip_whitespace(text_col: str) -> Column:
    """Remove leading and trailing whitespace.

    Spark decodes the whole string to right-trim it, so that is skipped when the last byte is a visible ASCII character.
    """
    ends_with_visible_ascii = (
        f"substr(binary({text_col}), -1) BETWEEN binary('!') AND binary('~')"
    )
    return expr(
        f"if({ends_with_visible_ascii}, {_trim_sql('LEADING', text_col)}, {_trim_sql('BOTH', text_col)})"
    )


def is_blank(text_col: str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return expr(f"coalesce({_trim_sql('LEADING', text_col)}, '') = ''")


def fingerprint(text_col: str) -> Column:
    """Return the SHA-256 digest, a comparison key that is only 32 bytes to shuffle regardless of text length."""
    return expr(f"unhex(sha2({text_col}, 256))")


def char_count(text_col: str) -> Column:
    """Count the code points in the text, returning 0 for null."""
    return expr(f"coalesce(length({text_col}), 0)")


def word_count(text_col: str) -> Column:
    """Count the words (sequences of letters, numbers or underscores) in the text, returning 0 for null."""
    return expr(f"coalesce(regexp_count({text_col}, {literal(WORD_PATTERN)}), 0)")


def token_count(text_col: str) -> Column:
    """Count the teacher model's input tokens before truncation, including special tokens.

    Only U+0130 is lowercased. It is the only character whose lowercasing affects the count, because its lowercase
    form contains a combining mark that ends a token.
    """
    normalized = f"replace({text_col}, 'İ', {literal('İ'.lower())})"
    return expr(
        f"regexp_count({normalized}, {literal(TOKEN_PATTERN)}) + {SPECIAL_TOKENS}"
    )


def tokenize(text_col: str, stop_words: Iterable[str] = ()) -> Column:
    """Extract lowercase tokens of two or more characters, excluding stop words and preserving order and duplicates."""
    tokens = f"regexp_extract_all(lower({text_col}), {literal(TOKEN_PATTERN)}, 0)"
    return expr(f"filter({tokens}, token -> NOT {is_in('token', stop_words)})")


def ngrams(tokens_col: str, ngram_range: tuple[int, int]) -> Column:
    """Build the space-joined n-grams of the array column `tokens_col` for every n in `ngram_range`."""
    min_n, max_n = ngram_range
    ngram_exprs = (
        f"transform(slice({tokens_col}, {n}, size({tokens_col})), (word, i) -> array_join(slice({tokens_col}, i + 1, {n}), ' '))"
        for n in range(min_n, max_n + 1)
    )
    return expr(f"concat({', '.join(ngram_exprs)})")


def _trim_sql(side: str, text_col: str) -> str:
    return f"trim({side} {literal(WHITE_SPACE)} FROM {text_col})"
