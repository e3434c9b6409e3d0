"""Normalization of company names, categories, countries and sources."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.reuse import let
from riskframe.functions.text import or_empty, normalize_whitespace, strip, title_case

_CATEGORY_BY_ALIAS = {
    alias: category
    for category, aliases in rules.CATEGORY_ALIASES.items()
    for alias in aliases
}
_COUNTRY_BY_ALIAS = {
    alias: country
    for country, abbreviations in rules.COUNTRY_ABBREVIATIONS.items()
    for alias in (country.lower(), *abbreviations)
}


def _literal_map(entries: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))


def _capitalize_word(word: Column) -> Column:
    is_acronym = (F.length(word) <= rules.ACRONYM_LENGTH) & (word == F.upper(word))
    return F.when(is_acronym, word).otherwise(F.initcap(word))


def clean_company(name: Column | str) -> Column:
    """Normalize a company name for display.

    Strips the legal suffix, collapses whitespace and capitalizes words, preserving acronyms:
    ``'orla GAS, Ltd.'`` becomes ``'Orla GAS'``. Returns ``''`` for null or a bare suffix.
    """
    punctuation = F.lit(",. ")
    base_name = F.regexp_replace(
        F.rtrim(normalize_whitespace(name), punctuation),
        f"(?iU){rules.LEGAL_SUFFIX_PATTERN}",
        "",
    )
    name_words = F.regexp_extract_all(
        F.rtrim(base_name, punctuation), F.lit("[^ ]+"), 0
    )
    return F.concat_ws(" ", F.transform(name_words, _capitalize_word))


def company_key(name: Column | str) -> Column:
    """Return the lowercase display name, used as the key for matching name variants."""
    return F.lower(clean_company(name))


def _normalize_category_text(category: Column) -> Column:
    return F.when(
        category != "", normalize_whitespace(F.translate(F.lower(category), "_-", "  "))
    )


def is_category_alias(category: Column) -> Column:
    """Return whether the value is a known alias, ignoring case, spacing and separators."""
    return _normalize_category_text(category).isin(*_CATEGORY_BY_ALIAS)


def clean_category(
    category: Column, more_aliases: Mapping[str, str] | None = None
) -> Column:
    """Return the canonical category, or null if none matches.

    Without an exact match, falls back to the first alias that contains or is contained in the
    value. ``more_aliases`` maps additional lowercase aliases to categories; these are tried last.
    """
    aliases = _CATEGORY_BY_ALIAS | dict(more_aliases or {})
    if unknown := set(aliases.values()).difference(rules.CATEGORIES):
        raise ValueError(f"aliases name unknown categories: {sorted(unknown)}")
    alias_map = _literal_map(aliases)

    def resolve_alias(text: Column) -> Column:
        matches = F.map_filter(
            alias_map, lambda key, _: text.contains(key) | key.contains(text)
        )
        return F.coalesce(
            F.try_element_at(alias_map, text), F.get(F.map_values(matches), 0)
        )

    is_canonical = category.isin(*rules.CATEGORIES)
    return F.when(is_canonical, category).otherwise(
        let(_normalize_category_text(category), resolve_alias)
    )


def lookup_country(country: Column | str) -> Column:
    """Return the canonical name for a known country or abbreviation, otherwise null."""
    return F.try_element_at(
        _literal_map(_COUNTRY_BY_ALIAS), F.lower(normalize_whitespace(country))
    )


def clean_country(country: Column | str) -> Column:
    """Return the canonical name, falling back to the trimmed, title-cased value. Never null."""
    return F.coalesce(lookup_country(country), title_case(strip(country)), F.lit(""))


def source_or_channel(source: Column, channel: Column) -> Column:
    """Return the reporting source, falling back to the channel if it is null or empty."""
    return F.when(source != "", source).otherwise(channel)


def clean_optional(text: Column | str) -> Column:
    """Trim an optional field and replace null with ``''``."""
    return strip(or_empty(text))
