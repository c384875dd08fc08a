"""URL predicates for the crawl frontier.

A URL is fetchable when it is non-null and starts with ``http://`` or
``https://`` -- case-sensitive and untrimmed, with nothing else checked, so
``http://`` alone qualifies and ``HTTP://x`` or `` http://x`` do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_KINDS = ("null", "empty", "valid", "bad_scheme")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_fetchable(url: Column | str) -> Column:
    url = _as_col(url)
    return url.isNotNull() & (url.startswith("http://") | url.startswith("https://"))


def url_kind(url: Column | str) -> Column:
    """``null``, ``empty``, ``valid`` or ``bad_scheme``."""
    url = _as_col(url)
    return (
        F.when(url.isNull(), F.lit("null"))
        .when(url == "", F.lit("empty"))
        .when(is_fetchable(url), F.lit("valid"))
        .otherwise(F.lit("bad_scheme"))
    )


def url_host(url: Column | str) -> Column:
    """Lower-cased host of a URL (``try_parse_url``), or null if none."""
    return F.lower(F.try_parse_url(_as_col(url), F.lit("HOST")))
