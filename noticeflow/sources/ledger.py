"""The crawl's resume ledger: the set of URLs already fetched and archived.

A ledger is UTF-8 text, one URL per line, appended to after each committed
chunk of a crawl.  Reading it strips every line of surrounding whitespace
(Python's notion: tab, carriage return, no-break space ...), drops blank lines
and keeps each URL once; no other normalisation is applied, so case, trailing
slashes and query strings distinguish URLs.

:class:`Ledger` combines optional seed lines (for example a ledger inherited
from an earlier crawler) with the text folder a crawl appends to.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions.text import strip_ws
from noticeflow.sources.warc import filesystem


def clean_ledger(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct non-blank stripped lines, as column ``url``."""
    urls = lines.select(strip_ws(column).alias("url"))
    return urls.where(F.col("url") != "").distinct()


def _exists(path: str) -> bool:
    fs, where = filesystem(path)
    return fs.get_file_info(where).type != pafs.FileType.NotFound


@dataclass
class Ledger:
    """Seed lines plus a text folder of appended lines."""

    folder: str
    seed: DataFrame | None = None

    def lines(self, spark: SparkSession) -> DataFrame:
        """All raw lines (column ``line``); a missing folder counts as empty."""
        parts = []
        if self.seed is not None:
            parts.append(self.seed.select(F.col(self.seed.columns[0]).alias("line")))
        if _exists(self.folder):
            parts.append(spark.read.text(self.folder).select(F.col("value").alias("line")))
        if not parts:
            return spark.createDataFrame([], "line string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def completed(self, spark: SparkSession) -> DataFrame:
        """The cleaned set of completed URLs."""
        return clean_ledger(self.lines(spark))

    def append(self, urls: DataFrame, column: str = "url") -> None:
        """Append URLs as lines; each call adds new files, never rewrites."""
        urls.select(F.col(column).alias("value")).write.mode("append").text(self.folder)
