"""Column functions for names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aforo.functions.parsing import col

# Acute-accented capital vowels and their plain forms, used to fold Spanish
# place names for matching; Ñ and Ü are kept on purpose.
ACUTE_VOWELS = "ÁÉÍÓÚ"
PLAIN_VOWELS = "AEIOU"

# Characters that stay as written when a URL is made safe, besides ASCII
# letters, digits and "_.-~".
URL_KEEP = ":/?&=%"


def fold_names(c: str | Column) -> Column:
    """Upper-case a name and replace Á, É, Í, Ó, Ú with plain vowels."""
    return F.translate(F.upper(col(c)), ACUTE_VOWELS, PLAIN_VOWELS)


def trim_space(c: str | Column) -> Column:
    """Drop white space of any kind, tabs and line ends included, around a text."""
    return F.btrim(col(c), F.lit(" \t\n\x0b\f\r"))


def percent_decode(c: str | Column) -> Column:
    """Decode ``%XY`` escapes as UTF-8 bytes.

    A ``+`` stays a ``+`` and a ``%`` not followed by two hex digits stays as
    written; bytes that are not valid UTF-8 become U+FFFD.
    """
    c = col(c)
    escaped = F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25")
    escaped = F.regexp_replace(escaped, r"\+", "%2B")
    return F.coalesce(F.try_url_decode(escaped), c)


def percent_encode_url(c: str | Column) -> Column:
    """Percent-encode a URL over its UTF-8 bytes.

    ASCII letters, digits, ``_.-~`` and ``:/?&=%`` stay; every other byte,
    space included, becomes ``%XY`` with upper-case hex, so escapes already in
    the URL stay as written.
    """
    out = F.url_encode(col(c))
    # Form encoding writes a space as "+" and keeps "*"; a literal "+" was
    # already encoded as %2B, so any "+" left is a space.
    out = F.replace(out, F.lit("+"), F.lit("%20"))
    out = F.replace(out, F.lit("*"), F.lit("%2A"))
    for ch in "~" + URL_KEEP.replace("%", ""):
        out = F.replace(out, F.lit(f"%{ord(ch):02X}"), F.lit(ch))
    # Last, or an escape such as %2F already in the input would be decoded.
    return F.replace(out, F.lit("%25"), F.lit("%"))
