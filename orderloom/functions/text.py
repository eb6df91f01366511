"""String expressions for product names and other text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    initcap,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    translate,
    trim,
    when,
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_AND_SEPARATOR = rf"[{_CASED}]++[^{_CASED}]*+|[^{_CASED}]++"
_ASCII_TITLE_CASE = r"\A[ -@]*+(?:[A-Z][a-z]*+(?:[ -@]++|\z))*+\z"
# Title case differs from upper case for four digraphs and for Georgian letters, which are left unchanged.
_UPPER_DIGRAPHS = "ǄǇǊǱ"
_TITLE_DIGRAPHS = "ǅǈǋǲ"
_GEORGIAN = ("ა", "ჿ")


def _capitalize(word: Column) -> Column:
    first_char = substring(word, 1, 1)
    upper = F.upper(first_char)
    rest = lower(substr(word, lit(2)))
    return (
        when(first_char <= "z", concat(upper, rest))
        .when(first_char.between(*_GEORGIAN), concat(first_char, rest))
        .when(
            length(upper) == 1,
            concat(translate(upper, _UPPER_DIGRAPHS, _TITLE_DIGRAPHS), rest),
        )
        .otherwise(initcap(word))
    )


def title_case(text: Column) -> Column:
    """Convert text to title case, treating each run of cased letters as a word.

    Unlike in ``initcap``, digits, hyphens and apostrophes are word boundaries: "WI-FI 4k" becomes
    "Wi-Fi 4K". A fast path skips splitting for simple ASCII text that is already title-cased.
    """
    words = regexp_extract_all(text, lit(_WORD_AND_SEPARATOR), 0)
    title_cased = array_join(transform(words, _capitalize), "")
    return when(text.rlike(_ASCII_TITLE_CASE), text).otherwise(title_cased)


def normalize_name(text: Column) -> Column:
    """Lowercase the text, collapse repeated spaces and trim both ends."""
    return trim(regexp_replace(lower(text), " {2,}", " "))


def plural(name: Column) -> Column:
    """Append "s" unless the name already ends in a lowercase "s"."""
    return when(name.endswith("s"), name).otherwise(concat(name, lit("s")))


def format_template(template: str, *values: Column) -> Column:
    """Fill the ``{}`` placeholders in ``template``. Return null if any value is null."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value.cast("string"), lit(literal)]
    return concat(*parts)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))
