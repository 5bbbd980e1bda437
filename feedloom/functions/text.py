"""Column expressions that extract tokens, hashtags, handles and words from post text.

In the patterns, ``\\s`` matches ASCII whitespace (space, tab, LF, VT, FF, CR) and ``\\w`` an ASCII letter,
digit or underscore. Most texts contain no ``#`` or ``@``, so a substring check guards the expensive regexes.
When that check fails, the result is null instead of an empty array; ``explode`` treats both the same.
"""

import functools
import operator
import unicodedata
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

# Regex patterns for parsing post text.
HASHTAG_TOKEN_PATTERN = r"#(?<!\S#)\S*"
HASHTAG_PATTERN = r"#(?<!\S#)\S+"
MENTION_PATTERN = r"@(\w+)"
LAST_HANDLE_PATTERN = r"\A.*(@\w+)\s+.*\z"
REPOST_AUTHOR_PATTERN = r"\ART @(\w+):"
MARKUP_PATTERN = r"\ART |(?<!\S)\S*?(?:[#＃@]|://)\S*"
WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}"

_FOLDABLE_CODE_POINT_LIMIT = 0x20000
_MAX_CODE_POINT_GAP = 0x100


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace, dropping empty tokens and leaving the rest unchanged."""
    return array_remove(split(text, r"\s"), "")


def split_on_space(text: Column) -> Column:
    """Split on single spaces. Line breaks and tabs are not delimiters."""
    return split(text, " ")


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of ``substrings``, using a byte search that supports predicate pushdown."""
    if isinstance(substrings, str) or not substrings:
        raise ValueError(f"expected a list of one or more words, not {substrings!r}")
    return functools.reduce(operator.or_, map(text.contains, substrings))


def has_token(text: Column, term: str) -> Column:
    """Check whether any token equals ``term``, ignoring case. This mirrors how a filtered feed matches rules."""
    text, token = lower(text), lower(lit(term))
    return text.contains(token) & array_contains(split_on_whitespace(text), token)


def extract_hashtag_tokens(text: Column) -> Column:
    """Extract all tokens that start with ``#`` verbatim, including duplicates and a bare ``#``."""
    return when(
        text.contains("#"), regexp_extract_all(text, lit(HASHTAG_TOKEN_PATTERN), 0)
    )


def extract_hashtags(text: Column) -> Column:
    """Extract the distinct lowercased hashtags, excluding a bare ``#``."""
    return when(
        text.contains("#"),
        array_distinct(regexp_extract_all(lower(text), lit(HASHTAG_PATTERN), 0)),
    )


def extract_mentions(text: Column) -> Column:
    """Extract the lowercased handle after each ``@``, preserving order and duplicates.

    Handles are extracted first because lowercasing the text would turn a Kelvin sign into an ASCII letter.
    """
    raw_handles = regexp_extract_all(text, lit(MENTION_PATTERN), 1)
    return when(
        text.contains("@"),
        array_remove(split(lower(array_join(raw_handles, " ")), " "), ""),
    )


def extract_last_handle(text: Column) -> Column:
    """Extract the first line's last ``@handle`` followed by whitespace, as an array of at most one element.

    The text does not match if it has line breaks outside that whitespace.
    """
    return when(
        text.contains("@"), regexp_extract_all(text, lit(LAST_HANDLE_PATTERN), 1)
    )


def extract_repost_author(text: Column) -> Column:
    """Extract the lowercased name from a leading ``RT @name:``, or null if there is none."""
    return lower(get(regexp_extract_all(text, lit(REPOST_AUTHOR_PATTERN), 1), 0))


def words(text: Column) -> Column:
    """Split the text into lowercased words of Unicode letters, marks and digits.

    Punctuation is replaced before lowercasing so that it cannot affect whether a Greek sigma takes its final form.
    """
    return array_remove(
        split(lower(regexp_replace(text, f"[^{WORD_CHARACTERS}]+", " ")), " "), ""
    )


def extract_prose_words(text: Column) -> Column:
    """Extract :func:`words` after removing the repost prefix and tokens that contain a hashtag, handle or URL."""
    return words(regexp_replace(text, MARKUP_PATTERN, ""))


def has_normalized_word(text: Column, word: str) -> Column:
    """Check for a whole-word match of ``word``, ignoring case, accents and Unicode normalization form.

    Spark cannot normalize text, so each letter of the word is expanded to a class of all characters that
    fold to it, followed by any combining marks. Large character classes are slow to match, so a looser
    pattern with a few ranges per letter filters out most texts first.
    """
    letter_variants = [
        sorted(map(ord, letter + _get_letter_variants().get(letter, "")))
        for letter in _fold_case_and_accents(word)
    ]
    loose_pattern, exact_pattern = (
        "".join(
            _letter_pattern(code_points, max_gap) for code_points in letter_variants
        )
        for max_gap in (_MAX_CODE_POINT_GAP, 1)
    )
    whole_word_pattern = (
        f"(?:\\A|[^{WORD_CHARACTERS}])\\p{{M}}*+{exact_pattern}(?![{WORD_CHARACTERS}])"
    )
    return text.rlike(loose_pattern) & text.rlike(whole_word_pattern)


def _letter_pattern(code_points: list[int], max_gap: int) -> str:
    """Build a character class followed by optional marks, merging non-ASCII ranges up to ``max_gap`` apart."""
    ranges = []
    for code_point in code_points:
        if ranges and ranges[-1][0] > 0x7F and code_point - ranges[-1][1] <= max_gap:
            ranges[-1][1] = code_point
        else:
            ranges.append([code_point, code_point])
    char_class = "".join(
        f"\\x{{{low:x}}}" + (f"-\\x{{{high:x}}}" if high > low else "")
        for low, high in ranges
    )
    return f"[{char_class}]\\p{{M}}*+"


def _fold_case_and_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return unicodedata.normalize("NFC", unaccented.lower())


@functools.cache
def _get_letter_variants() -> dict[str, str]:
    """Map each base letter to the uppercase and accented characters that fold to it."""
    variants = defaultdict(str)
    for char in map(chr, range(_FOLDABLE_CODE_POINT_LIMIT)):
        if char.lower() != char or unicodedata.decomposition(char):
            variants[_fold_case_and_accents(char)] += char
    return dict(variants)
