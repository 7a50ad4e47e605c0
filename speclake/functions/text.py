"""Generic column expressions for extracting numbers, words and keywords from free text."""

import sys
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-insensitive matching with Unicode-aware \s, \w, \d and \b, as scraped text has thin and non-breaking spaces.
CASE_INSENSITIVE = "(?iU)"

# The lookbehinds anchor each match to the start of a digit sequence, keeping the search linear in the text length.
WHOLE_NUMBER = r"(\d(?<!\d\d)\d*+)"
DECIMAL_NUMBER = r"(\d(?<!\d\d)\d*+(?:\.\d++)?)"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_case(text: Column) -> Column:
    """Convert to uppercase, the canonical form for comparing and storing brands and processor descriptors."""
    return F.upper(text)


def normalize_digits(text: Column) -> Column:
    """Convert Unicode decimal digits, such as `５` and `५`, to ASCII 0-9."""
    return F.translate(text, *_build_digit_translation())


def extract(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, or null if none. This avoids a costly exception when casting `""`."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def extract_integer_before(text: Column, unit: str) -> Column:
    """Extract the first digit sequence preceding the `unit` pattern, or null if there is none or it overflows."""
    return normalize_digits(
        extract(text, rf"{CASE_INSENSITIVE}{WHOLE_NUMBER}\s?{unit}")
    ).try_cast("bigint")


def extract_decimal_before(text: Column, unit: str) -> Column:
    """Extract the first decimal number preceding the `unit` pattern, or null if there is none."""
    number = normalize_digits(
        extract(text, rf"{CASE_INSENSITIVE}{DECIMAL_NUMBER}\s?{unit}")
    ).try_cast("double")
    return F.nullif(number, F.lit(float("inf")))


def extract_word_before(text: Column, keyword: str, default: str) -> Column:
    """Extract the uppercased word preceding `keyword`, or `default` if there is none. Null input stays null."""
    word = F.regexp_extract(
        normalize_case(text), rf"(?U)\b(\w++)\s++{keyword.upper()}\b", 1
    )
    return F.regexp_replace(word, r"\A\z", default)


def find_first_keyword(
    text: Column, keywords: Sequence[str], *, ignore_case: bool = False
) -> Column:
    """Return the first of `keywords`, in list order, that the text contains, or null if none match."""
    search_text = F.lower(text) if ignore_case else text
    matches = [
        F.when(search_text.contains(word.lower() if ignore_case else word), word)
        for word in keywords
    ]
    return F.coalesce(*matches)


def mask_digits(text: Column) -> Column:
    """Replace each digit sequence with `9`, so strings with the same format compare equal."""
    return F.regexp_replace(text, "[0-9]+", "9")


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII Unicode decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode))))
    return digits, "".join(str(int(digit)) for digit in digits)
