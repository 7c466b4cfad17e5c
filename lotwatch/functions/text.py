"""String expressions with the exact whitespace, case and number handling the crawl data needs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's default trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The only non-ASCII letters whose lowercase form contains an ASCII letter.
_LOWER_TO_ASCII = ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\N{KELVIN SIGN}")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return F.rlike(text, F.lit(f"[^{WHITE_SPACE}]"))


def remove_substrings(text: Column | str, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def fold_case(text: Column | str) -> Column:
    """Lowercase text for matching, without mapping non-ASCII letters to ASCII ones."""
    for letter in _LOWER_TO_ASCII:
        text = F.replace(text, F.lit(letter), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.lower(text)


def parse_integer(text: Column | str, signed: bool = True) -> Column:
    """Parse ASCII digits as a 64-bit integer. Return null on invalid input or overflow.

    The regex is applied first because a cast alone also accepts padding and control characters.
    """
    pattern = r"\A[+-]?[0-9]+\z" if signed else r"\A[0-9]+\z"
    return F.regexp_extract(text, pattern, 0).try_cast("bigint")


def form_encode(text: Column | str) -> Column:
    """URL-encode a query value: keep ``_.-~``, use ``+`` for spaces and ``%XX`` for other bytes."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
