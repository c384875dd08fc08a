"""Converting the raw takedown exports into typed Parquet tables.

Each export is checked against its declared types while it is written: ids and
counters must be unsigned (``request_id`` below 2^63, the rest below 2^32),
and request dates null or strict ``YYYY-MM-DDTHH:MM:SSZ``, parsed into a
zone-less ``request_ts``.  A single invalid value fails that export's write
job (``raise_error`` in the projection), so a table is validated and written
in one pass and nothing of a failed export is kept.  The other exports still
convert; the run as a whole counts as failed.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions.dates import is_invalid_date, parse_strict_ts
from noticeflow.functions.validation import UNSIGNED_BITS, unsigned_violation
from noticeflow.session import fresh_dir
from noticeflow.sources.tables import DOMAINS, REQUESTS, UNACTIONED, read_table

EXPORTS = (REQUESTS, DOMAINS, UNACTIONED)
CODECS = ("zstd", "snappy", "gzip", "lz4", "uncompressed")


@dataclass
class ExportResult:
    table_name: str
    ok: bool
    path: str | None
    error: str | None


class IngestFailed(RuntimeError):
    """At least one export held a value outside its declared type."""

    def __init__(self, results: list[ExportResult]):
        self.results = results
        bad = ", ".join(r.table_name for r in results if not r.ok)
        super().__init__(f"exports failed: {bad}")


def checked_export(df: DataFrame, table: str) -> DataFrame:
    """The typed table, raising at run time on the first invalid value."""
    bits = UNSIGNED_BITS[table]
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in bits:
            bad = unsigned_violation(df, name, bits[name])
            msg = F.concat(F.lit(f"{table}.{name} outside unsigned range: "), c.cast("string"))
            cols.append(F.when(bad, F.raise_error(msg)).otherwise(c.cast("bigint")).alias(name))
        elif name == "request_date":
            msg = F.concat(F.lit(f"{table}.request_date not a strict timestamp: '"), c, F.lit("'"))
            cols.append(
                F.when(is_invalid_date(c), F.raise_error(msg).cast("timestamp_ntz"))
                .otherwise(parse_strict_ts(c))
                .alias("request_ts")
            )
        else:
            cols.append(c)
    return df.select(*cols)


def _remove_if_created(path: str, existed_before: bool) -> None:
    if existed_before:
        return
    fs, where = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    if fs.get_file_info(where).type != pafs.FileType.NotFound:
        fs.delete_dir(where)


def _exists(path: str) -> bool:
    fs, where = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    return fs.get_file_info(where).type != pafs.FileType.NotFound


def ingest_exports(
    spark: SparkSession,
    exports: dict[str, DataFrame],
    out_dir: str,
    compression: str = "zstd",
    fail_on_error: bool = False,
) -> list[ExportResult]:
    """Write each export to ``out_dir/<table>``; report per-table success.

    A failed export leaves no output folder behind.  With ``fail_on_error``,
    :class:`IngestFailed` is raised after every export has been tried.
    """
    if compression not in CODECS:
        raise ValueError(f"unknown compression {compression!r}; use one of {CODECS}")
    results = []
    for table, df in exports.items():
        path = f"{out_dir.rstrip('/')}/{table}"
        existed = _exists(path)
        try:
            checked_export(df, table).write.mode("errorifexists").parquet(path, compression=compression)
            results.append(ExportResult(table, True, path, None))
        except Exception as err:
            _remove_if_created(path, existed)
            results.append(ExportResult(table, False, None, str(err).splitlines()[0][:500]))
    if fail_on_error and not all(r.ok for r in results):
        raise IngestFailed(results)
    return results


def ingest_report(spark: SparkSession, results: list[ExportResult]) -> DataFrame:
    """One row per export: name, success, and rows of the written table.

    Row counts are read from the written Parquet footers, not from the input.
    """
    parts = []
    for r in results:
        if r.ok:
            parts.append(
                spark.read.parquet(r.path)
                .agg(F.count(F.lit(1)).alias("rows_written"))
                .select(F.lit(r.table_name).alias("table_name"), F.lit(True).alias("ok"), "rows_written")
            )
        else:
            parts.append(
                spark.range(1).select(
                    F.lit(r.table_name).alias("table_name"),
                    F.lit(False).alias("ok"),
                    F.lit(None).cast("bigint").alias("rows_written"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_ingest_takedown_exports(spark: SparkSession, base: str) -> DataFrame:
    """Convert the three exports of ``base`` into typed zstd Parquet."""
    exports = {name: read_table(spark, base, name) for name in EXPORTS}
    results = ingest_exports(spark, exports, fresh_dir(spark, "typed-exports"))
    return ingest_report(spark, results)
