"""Loading the takedown tables from a folder of Parquet files.

Each table lives at ``<base>/<name>.parquet``.  Tables exported with the
original CSV headers (``Request ID``, ``Lumen URL`` ...) are renamed to the
snake_case names the rest of the package uses, so either form can be loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

REQUESTS = "takedown_requests"
DOMAINS = "takedown_domains"
UNACTIONED = "unactioned_urls"
LEDGER = "crawl_ledger"
RESPONSES = "served_responses"
WARC_RECORDS = "warc_records"

# Original export headers and the column names used in this package.
ORIGINAL_HEADERS = {
    "Request ID": "request_id",
    "Date": "request_date",
    "Lumen URL": "notice_url",
    "Copyright owner ID": "owner_id",
    "Copyright owner name": "owner_name",
    "Reporting organization ID": "reporter_id",
    "Reporting organization name": "reporter_name",
    "URLs removed": "urls_removed",
    "URLs that were not in Google's search index": "urls_not_indexed",
    "URLs for which we took no action": "urls_no_action",
    "URLs pending review": "urls_pending",
    "From Abuser": "from_abuser",
    "Domain": "domain",
    "URL": "url",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def with_standard_names(df: DataFrame) -> DataFrame:
    """Rename original export headers to snake_case; other columns stay."""
    renames = {c: ORIGINAL_HEADERS[c] for c in df.columns if c in ORIGINAL_HEADERS}
    return df.withColumnsRenamed(renames) if renames else df


def read_table(
    spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one table, optionally projected to ``columns``.

    Projection happens on the lazy scan, so Parquet reads only those columns.
    A missing file raises.
    """
    df = with_standard_names(spark.read.parquet(table_path(base, name)))
    if columns is not None:
        df = df.select(*columns)
    return df
