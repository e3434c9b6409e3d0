"""Unicode-aware text helpers. Spark's built-in ``trim`` only removes ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character classes, without the enclosing brackets.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"

# Alnum matches only ASCII letters and digits.
_WORD = r"\p{Alnum}+"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(text, f"(?s)[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?", 0)


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return ~or_empty(text).rlike(f"[^{WHITE_SPACE}]")


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters, including those after a hyphen or apostrophe."""
    runs = F.regexp_extract_all(text, F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return F.array_join(F.transform(runs, F.initcap), "")


def words(text: Column | str) -> Column:
    """Split the text into lowercase ASCII alphanumeric tokens. Null yields an empty array."""
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit(_WORD), 0)


def has_words(text: Column | str) -> Column:
    """Return whether :func:`words` would produce at least one token."""
    return F.lower(or_empty(text)).rlike(_WORD)


def wording(text: Column | str) -> Column:
    """Normalize case and strip punctuation, returning the text's :func:`words` joined by spaces."""
    # Extracting whole phrases is twice as fast as extracting individual words.
    phrases = F.regexp_extract_all(F.lower(text), F.lit(f"{_WORD}(?: {_WORD})*+"), 0)
    return F.concat_ws(" ", phrases)


def text_digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle and compare instead of the full text.

    Null maps to an empty digest, so joins need no null check that would compute the hash twice.
    """
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))
