"""Normalize and match manually entered names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
UNICODE_WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
NORMALIZATION_FORMS = ("NFC", "NFD", "NFKC", "NFKD")

# Unicode category Cf, including code points that are newer than Java 17's character tables.
_FORMAT_CHAR_PATTERN = r"[\p{Cf}\x{0890}\x{0891}\x{13439}-\x{1343F}]"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(UNICODE_WHITESPACE))


def exact_name(text: Column | str) -> Column:
    """Build an exact-match join key by stripping trailing spaces. Empty names become null so they never match."""
    return F.nullif(F.rtrim(text), F.lit(""))


def clean_name(text: Column | str) -> Column:
    """Trim a name and remove invisible format characters, such as joiners and directional marks."""
    return F.regexp_replace(trim_whitespace(text), _FORMAT_CHAR_PATTERN, "")


def remove_spaces(text: Column) -> Column:
    """Remove all ASCII spaces."""
    return F.replace(text, F.lit(" "))


def normalize_unicode(text: Column, form: str) -> Column:
    """Normalize text to one of the ``NORMALIZATION_FORMS``.

    Spark has no built-in function for this, but calling its bundled ICU library avoids a Python UDF.
    """
    if form not in NORMALIZATION_FORMS:
        raise ValueError(
            f"Unknown normal form {form!r}; choose from {NORMALIZATION_FORMS}"
        )
    method = "compose" if form.endswith("C") else "decompose"
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit(method), text, F.lit("K" in form)
    )
    return F.when(text.isNotNull(), normalized)


def match_key(text: Column | str) -> Column:
    """Build a normalized join key that ignores case, spaces, format characters and Unicode compatibility variants."""
    return remove_spaces(F.lower(normalize_unicode(clean_name(text), "NFKC")))


def display_name(title: Column | str, identifier: Column) -> Column:
    """Return the trimmed title, falling back to the ID as a string if the title is null or blank."""
    return F.coalesce(
        F.nullif(trim_whitespace(title), F.lit("")), identifier.cast("string")
    )


@cache
def _build_digit_translation() -> tuple[str, str]:
    digits = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def to_ascii_digits(text: Column) -> Column:
    """Convert decimal digits from any script, such as Persian, to ASCII 0-9."""
    return F.translate(text, *_build_digit_translation())
