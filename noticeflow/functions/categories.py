"""Platform category of a targeted domain.

The domain is lower-cased (full Unicode) but not trimmed, then checked against
an ordered rule list; the first rule that matches gives the label.  "Contains"
is a literal substring test.  A null domain is ``Unknown``; anything no rule
matches, the empty string included, is ``Other/Unknown``.

The rules become one native ``CASE WHEN`` expression, so classifying a domain
costs a few substring searches inside generated code and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class CategoryRule(NamedTuple):
    label: str
    contains: tuple[str, ...] = ()
    equals: tuple[str, ...] = ()


NULL_LABEL = "Unknown"
DEFAULT_LABEL = "Other/Unknown"

# Platform categories, in the order they are tried: label, substrings that
# mark the category, and whole domain names that mark it.
CATEGORY_RULES: tuple[CategoryRule, ...] = (
    CategoryRule(
        "P2P/Torrent",
        ("torrent",),
        ("thepiratebay.org", "1337x.to", "yts.mx", "rarbg.to", "rutracker.org"),
    ),
    CategoryRule(
        "Cyberlocker/Hosting",
        ("mega.nz", "rapidgator", "1fichier", "zippyshare", "uploaded.net"),
    ),
    CategoryRule(
        "UGC Platform",
        ("youtube.com", "dailymotion.com", "vimeo.com", "soundcloud.com"),
    ),
    CategoryRule(
        "Social Media",
        ("facebook.com", "twitter.com", "vk.com", "instagram.com"),
    ),
    CategoryRule("Cloud Storage Abuse", ("drive.google.com", "docs.google.com")),
    CategoryRule("Google Service (Other)", ("google.com", "blogspot.com")),
    CategoryRule("Cloud Storage Abuse", ("dropbox.com",)),
    CategoryRule("Streaming (Generic)", ("stream", "movie", "watch")),
)


def category_labels(rules: Sequence[CategoryRule] = CATEGORY_RULES) -> list[str]:
    """Every label the rules can give, in first-appearance order."""
    labels = [NULL_LABEL]
    for rule in rules:
        if rule.label not in labels:
            labels.append(rule.label)
    labels.append(DEFAULT_LABEL)
    return labels


def categorize(domain: Column | str, rules: Sequence[CategoryRule] = CATEGORY_RULES) -> Column:
    """Category label of a domain column, as one ``CASE WHEN`` chain."""
    domain = F.col(domain) if isinstance(domain, str) else domain
    lowered = F.lower(domain)
    expr = F.when(domain.isNull(), F.lit(NULL_LABEL))
    for rule in rules:
        cond = None
        for part in rule.contains:
            test = lowered.contains(part)
            cond = test if cond is None else cond | test
        if rule.equals:
            test = lowered.isin(*rule.equals)
            cond = test if cond is None else cond | test
        if cond is not None:
            expr = expr.when(cond, F.lit(rule.label))
    return expr.otherwise(F.lit(DEFAULT_LABEL))
