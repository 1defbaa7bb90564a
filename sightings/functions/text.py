"""Text expressions: whitespace handling, the normalised address form, URL path encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character: the same 29 characters as Python's str.isspace
# (Unicode White_Space, which includes U+00A0, plus the separators U+001C-U+001F).
WS = r"(?U)[\s\x{1C}-\x{1F}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace, every Unicode whitespace character counting."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+$", "")


def collapse_ws(c) -> Column:
    """Replace every run of whitespace with one space and trim the ends."""
    return strip_ws(F.regexp_replace(_col(c), rf"{WS}+", " "))


def norm_text(c) -> Column:
    """Address form that ignores case and spacing: full Unicode upper case, runs collapsed, trimmed."""
    return collapse_ws(F.upper(_col(c)))


def is_short(c, min_chars: int = 3) -> Column:
    """True when the text has fewer than `min_chars` code points, surrounding spaces counted."""
    return F.length(_col(c)) < F.lit(min_chars)


def percent_encode_path(c) -> Column:
    """Percent-encode UTF-8 bytes, leaving A-Z a-z 0-9 '_' '.' '-' '~' and '/' unchanged.

    url_encode is form encoding (space as '+', '*' kept, '~' and '/' encoded), so four
    replacements turn it into path encoding. A literal '+' is already '%2B' at that point.
    """
    enc = F.url_encode(_col(c))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))
