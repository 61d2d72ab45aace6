"""Normalization and tokenization of manually entered names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the four separator control characters U+001C to U+001F.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# A tag is matched greedily, from the first "(" on a line to the last ")".
TAG_PATTERN = r"(?d)\(.+\)"

_UNCASED_PATTERN = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_NORMALIZED_NAME_PATTERN = r"[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+"


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters: ``o'neil ANNE-marie`` gives ``O'Neil Anne-Marie``.

    ``initcap`` starts words only at spaces, so every uncased character is lent one for the moment.
    """
    padded = F.regexp_replace(text, _UNCASED_PATTERN, "$0 ")
    capitalized = F.regexp_replace(F.initcap(padded), f"({_UNCASED_PATTERN}) ", "$1")
    return F.when(text.rlike(r"\A[A-Za-z ]*+\z"), F.initcap(text)).otherwise(
        capitalized
    )


def strip_parenthetical(text: Column) -> Column:
    """Remove parenthesized tags: ``A (x) B (y) C`` becomes ``A  C``. A lone ``()`` is kept."""
    return F.regexp_replace(text, TAG_PATTERN, "")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"{WHITESPACE_PATTERN}++", " ")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def tidy_name(name: Column) -> Column:
    """Title-case a name and remove tags and extra whitespace. A tag-only name becomes empty.

    Most names are already normalized apart from a trailing tag, so a single regex match serves as
    a fast path that skips the four transformations.
    """
    is_normalized = name.rlike(rf"\A{_NORMALIZED_NAME_PATTERN}(?: {TAG_PATTERN})?\z")
    normalized = F.trim(collapse_whitespace(strip_parenthetical(title_case(name))))
    return F.when(is_normalized, F.substring_index(name, " (", 1)).otherwise(normalized)


def is_nameless(name: Column) -> Column:
    """Return whether a name is null or would normalize to empty, without normalizing it."""
    starts_with_letter = name.between("A", "z")
    return name.isNull() | (
        ~starts_with_letter
        & name.rlike(rf"\A(?:{WHITESPACE_PATTERN}|{TAG_PATTERN})*+\z")
    )


def branch_key(name: Column) -> Column:
    """Normalize a name for the branch report: title-case and trim it, but keep tags."""
    return strip_whitespace(title_case(name))


def words(name: Column | str) -> Column:
    """Split a name on spaces, dropping empty tokens."""
    return F.array_remove(F.split(name, " "), "")


def sorted_distinct_words(name: Column | str) -> Column:
    """Return a name's distinct words in code point order."""
    return F.sort_array(F.array_distinct(words(name)))


def sorted_words(name: Column | str) -> Column:
    """Sort a name's words by code point and rejoin them, making it independent of word order."""
    return F.array_join(F.sort_array(words(name)), " ")


def trigrams(name: Column | str) -> Column:
    """Return the distinct substrings of three code points, without padding."""
    return F.array_distinct(F.regexp_extract_all(name, F.lit(r"(?s)(?=(...))."), 1))


def join_sorted_with_pipe(values: Column) -> Column:
    """Sort an array of strings by code point and join them with ``|``."""
    return F.array_join(F.sort_array(values), "|")
