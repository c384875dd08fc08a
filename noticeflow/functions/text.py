"""Whitespace stripping and display snippets, as native expressions.

Spark's ``trim`` removes only spaces; the ledger and snippets need Python's
notion of whitespace (tab, carriage return, no-break space, the Unicode space
separators ...).  ``btrim`` with the full set gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true (all lie below
# U+3001), so stripping matches Python's str.strip().
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(_as_col(c), F.lit(WHITESPACE))


def snippet(text: Column | str, max_chars: int = 2000) -> Column:
    """First ``max_chars`` characters, stripped, plus ``...`` if cut.

    Cutting happens before stripping, so leading whitespace uses up part of
    the budget.  Null text gives null.
    """
    text = _as_col(text)
    cut = strip_ws(F.substring(text, 1, max_chars))
    more = F.when(F.char_length(text) > max_chars, F.lit("...")).otherwise(F.lit(""))
    return F.when(text.isNotNull(), F.concat(cut, more))
