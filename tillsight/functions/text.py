"""Text normalisation expressions.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space
# property plus the four ASCII separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"

# The project's e-mail pattern.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def full_match(pattern: str) -> str:
    """The pattern anchored at the very end: Java's ``$`` would also accept a trailing line break."""
    return pattern[:-1] + r"\z" if pattern.endswith("$") else pattern + r"\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces too)."""
    return F.regexp_replace(_col(c), _STRIP, "")


def title_case(c: Column | str) -> Column:
    """Title-case: a letter is upper case at the start or after a non-letter.

    ``initcap`` alone only starts words after white space ("Mcdonald's"), so
    the text is cut after every non-letter, each piece gets ``initcap`` and
    the pieces are joined again: "harbor's café" gives "Harbor'S Café".
    """
    pieces = F.split(_col(c), r"(?<=\P{L})", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def normalize_label(c: Column | str) -> Column:
    """Strip, then title-case (categories, sub-categories, merchants)."""
    return title_case(strip_unicode(c))


def valid_email(c: Column | str) -> Column:
    """True when the text matches the project's e-mail pattern; null gives false."""
    return F.coalesce(_col(c).rlike(full_match(EMAIL_PATTERN)), F.lit(False))
