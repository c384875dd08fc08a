"""Data-quality checks on the takedown exports.

The exports are dirty: repeated rows, re-exported ids with changed counters,
domain rows pointing at no request, malformed dates and counters outside their
declared unsigned range.  These jobs measure that dirt, set invalid rows
aside, and merge re-exports so that each request keeps its latest row.

Each check is one scan with one or two aggregations; single-row reports are
built with conditional counts and unpivoted, never by scanning a table once
per figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from noticeflow.functions.dates import is_invalid_date, parse_strict_ts
from noticeflow.functions.validation import (
    REQUEST_COLUMNS,
    UNSIGNED_BITS,
    first_bad_column,
    unsigned_violation,
)
from noticeflow.operators.joins import align_key, join_domains_requests
from noticeflow.session import fresh_dir
from noticeflow.sources.request_store import create_store, read_store, refresh_store
from noticeflow.sources.tables import DOMAINS, REQUESTS, UNACTIONED, read_table, table_path

RAW_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("request_date", StringType()),
        StructField("notice_url", StringType()),
        StructField("owner_id", LongType()),
        StructField("owner_name", StringType()),
        StructField("reporter_id", LongType()),
        StructField("reporter_name", StringType()),
        StructField("urls_removed", LongType()),
        StructField("urls_not_indexed", LongType()),
        StructField("urls_no_action", LongType()),
        StructField("urls_pending", LongType()),
        StructField("from_abuser", BooleanType()),
    ]
)

TYPED_REQUEST_COLUMNS = ("request_id", "request_ts", *REQUEST_COLUMNS[2:])


def typed_requests(requests: DataFrame) -> DataFrame:
    """Request rows with ``request_date`` parsed into ``request_ts``."""
    return requests.select(
        "request_id", parse_strict_ts("request_date").alias("request_ts"), *REQUEST_COLUMNS[2:]
    )


def with_bad_column(requests: DataFrame) -> DataFrame:
    """Request rows plus ``bad_column``, the first invalid column (or null)."""
    return requests.select(*REQUEST_COLUMNS, first_bad_column(requests, REQUESTS).alias("bad_column"))


def split_schema() -> StructType:
    """Layout of a split: raw columns, parsed timestamp, bad column, status."""
    return StructType(
        list(RAW_REQUEST_SCHEMA.fields)
        + [
            StructField("request_ts", TimestampNTZType()),
            StructField("bad_column", StringType()),
            StructField("status", StringType()),
        ]
    )


def split_requests(
    spark: SparkSession, requests: DataFrame, out_dir: str, overwrite: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows typed and invalid rows to quarantine, in one pass.

    One job writes ``out_dir`` partitioned by ``status`` (``valid`` or
    ``quarantined``); the two returned tables read their partition back.
    Typed rows plus quarantined rows equal the input rows.  ``overwrite``
    replaces an earlier split in ``out_dir`` (a replayed stream batch).
    """
    checked = with_bad_column(requests)
    staged = checked.select(
        *[F.col(f.name).cast(f.dataType) for f in RAW_REQUEST_SCHEMA.fields],
        parse_strict_ts("request_date").alias("request_ts"),
        "bad_column",
        F.when(F.col("bad_column").isNull(), F.lit("valid")).otherwise(F.lit("quarantined")).alias("status"),
    )
    mode = "overwrite" if overwrite else "errorifexists"
    staged.write.mode(mode).partitionBy("status").parquet(out_dir, compression="zstd")
    written = spark.read.schema(split_schema()).parquet(out_dir)
    typed = written.where(F.col("status") == "valid").select(*TYPED_REQUEST_COLUMNS)
    quarantined = written.where(F.col("status") == "quarantined").select(*REQUEST_COLUMNS, "bad_column")
    return typed, quarantined


def merge_request_reexports(requests: DataFrame, order_col: str = "_pos") -> DataFrame:
    """One row per ``request_id``: the row with the greatest ``order_col``.

    ``max_by`` is an ordinary aggregate, so each task keeps only its latest
    row per id before the shuffle.
    """
    latest = F.max_by(F.struct(*REQUEST_COLUMNS), F.col(order_col))
    return requests.groupBy("request_id").agg(latest.alias("row")).select("row.*")


def with_stored_position(df: DataFrame, rank: int = 0) -> DataFrame:
    """Add ``_pos``: (batch rank, file path, row index within the file).

    ``df`` must come straight from a Parquet scan, whose hidden ``_metadata``
    column gives each row's position in the stored order.
    """
    pos = F.struct(
        F.lit(rank).alias("batch"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return df.select(*REQUEST_COLUMNS, pos.alias("_pos"))


def upsert_requests(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a new export batch into an existing merged table.

    Both inputs carry ``_pos`` (see :func:`with_stored_position`, giving the
    batch a higher rank); the batch's rows replace existing rows by id.
    """
    rows = batch if existing is None else existing.unionByName(batch)
    return merge_request_reexports(rows)


def duplicate_request_ids(requests: DataFrame) -> DataFrame:
    """Ids with more than one row: their rows and distinct row versions.

    Rows are first counted per full row (nulls equal), then per id.
    """
    per_version = requests.groupBy(*REQUEST_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("request_id")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("row_count") > 1)
    )


def orphan_domain_rows(domains: DataFrame, requests: DataFrame) -> DataFrame:
    """Domain rows with a null id, and with an id no request has."""
    known = requests.select("request_id").distinct().withColumn("_known", F.lit(True))
    # One row per id before the join, as null ids would all meet in one task.
    ids = align_key(domains.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n")), known, "request_id")
    flagged = ids.join(known, "request_id", "left")
    orphan = F.col("request_id").isNotNull() & F.col("_known").isNull()
    summary = flagged.agg(
        F.coalesce(F.sum(F.when(F.col("request_id").isNull(), F.col("_n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("unknown_rows"),
        F.count_if(orphan).alias("unknown_ids"),
    )
    return summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("null_request_id").alias("kind"), F.col("null_rows").alias("row_count"),
                         F.lit(0).cast("bigint").alias("distinct_ids")),
                F.struct(F.lit("unknown_request_id").alias("kind"), F.col("unknown_rows").alias("row_count"),
                         F.col("unknown_ids").alias("distinct_ids")),
            )
        )
    )


def unsigned_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Out-of-range values per checked column of each export, zeros included."""
    parts = []
    for table, df in tables.items():
        bits = UNSIGNED_BITS[table]
        counts = df.agg(*[F.count_if(unsigned_violation(df, c, b)).alias(c) for c, b in bits.items()])
        parts.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.col(c).alias("violations"),
                            )
                            for c in bits
                        ]
                    )
                )
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def request_date_parse_failures(requests: DataFrame) -> DataFrame:
    """Distinct non-null dates failing the strict format, with their rows."""
    return (
        requests.select("request_date")
        .where(is_invalid_date("request_date"))
        .groupBy(F.col("request_date").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def domain_request_pairs(domains: DataFrame, requests: DataFrame) -> DataFrame:
    """Every (domain row, request row) pair sharing a request id."""
    pairs = join_domains_requests(
        domains.select("request_id", "domain"),
        requests.select("request_id", "request_date", "reporter_name"),
    )
    return pairs.select("request_id", "domain", "request_date", "reporter_name")


# Jobs over a folder of tables: each takes (spark, base folder).


def run_quarantine_invalid_requests(spark: SparkSession, base: str) -> DataFrame:
    _, quarantined = split_requests(spark, read_table(spark, base, REQUESTS), fresh_dir(spark, "requests-split"))
    return quarantined


def run_merge_request_reexports(spark: SparkSession, base: str) -> DataFrame:
    """Merge re-exports into a stored table that later exports can update, and return it as stored."""
    rows = with_stored_position(spark.read.parquet(table_path(base, REQUESTS)))
    out = fresh_dir(spark, "request-store")
    create_store(merge_request_reexports(rows), out)
    return read_store(spark, out)


def run_refresh_request_store(spark: SparkSession, base: str) -> DataFrame:
    """Store an old export, bring it up to date with the newest one, and return what changed.

    The old export is the first row of each request dated before 2024, the new one the last row of every request.
    """
    rows = with_stored_position(spark.read.parquet(table_path(base, REQUESTS)))
    first = rows.groupBy("request_id").agg(F.min_by(F.struct(*REQUEST_COLUMNS), "_pos").alias("row")).select("row.*")
    out = fresh_dir(spark, "request-store")
    create_store(first.where("request_date < '2024'"), out)
    return refresh_store(spark, out, merge_request_reexports(rows))


def run_duplicate_request_ids(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_request_ids(read_table(spark, base, REQUESTS))


def run_orphan_domain_rows(spark: SparkSession, base: str) -> DataFrame:
    return orphan_domain_rows(
        read_table(spark, base, DOMAINS, ["request_id"]), read_table(spark, base, REQUESTS, ["request_id"])
    )


def run_unsigned_violations(spark: SparkSession, base: str) -> DataFrame:
    return unsigned_violations(
        {name: read_table(spark, base, name, list(UNSIGNED_BITS[name])) for name in (REQUESTS, DOMAINS, UNACTIONED)}
    )


def run_request_date_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    return request_date_parse_failures(read_table(spark, base, REQUESTS, ["request_date"]))


def run_domain_request_pairs(spark: SparkSession, base: str) -> DataFrame:
    return domain_request_pairs(read_table(spark, base, DOMAINS), read_table(spark, base, REQUESTS))


# Expected-result SQL (DuckDB) for the checks above.
STRICT_DATE_SQL = """(strftime(try_strptime(request_date, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
                      = request_date AND NOT starts_with(request_date, '0000'))"""

# Every request row with the first column that fails validation (null if none).
REQUEST_BAD_COLUMN_SQL = f"""
SELECT *, CASE WHEN request_id < 0 THEN 'request_id'
               WHEN request_date IS NOT NULL AND NOT coalesce({STRICT_DATE_SQL}, false) THEN 'request_date'
               WHEN owner_id < 0 OR owner_id >= 4294967296 THEN 'owner_id'
               WHEN reporter_id < 0 OR reporter_id >= 4294967296 THEN 'reporter_id'
               WHEN urls_removed < 0 OR urls_removed >= 4294967296 THEN 'urls_removed'
               WHEN urls_not_indexed < 0 OR urls_not_indexed >= 4294967296 THEN 'urls_not_indexed'
               WHEN urls_no_action < 0 OR urls_no_action >= 4294967296 THEN 'urls_no_action'
               WHEN urls_pending < 0 OR urls_pending >= 4294967296 THEN 'urls_pending' END AS bad_column
FROM takedown_requests"""

QUARANTINE_INVALID_REQUESTS_SQL = f"""
SELECT * FROM ({REQUEST_BAD_COLUMN_SQL}) WHERE bad_column IS NOT NULL"""

MERGE_REQUEST_REEXPORTS_SQL = """
SELECT * EXCLUDE (pos) FROM (SELECT *, row_number() OVER () AS pos FROM takedown_requests)
QUALIFY pos = max(pos) OVER (PARTITION BY request_id)"""

_CHANGED_COLUMNS_SQL = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in REQUEST_COLUMNS[1:])

REFRESH_REQUEST_STORE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS pos FROM takedown_requests),
     o AS (SELECT * FROM (SELECT * FROM r QUALIFY pos = min(pos) OVER (PARTITION BY request_id)) WHERE request_date < '2024'),
     n AS (SELECT * FROM r QUALIFY pos = max(pos) OVER (PARTITION BY request_id)),
     c AS (SELECT n.request_id, CASE WHEN o.request_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
                  CASE WHEN o.request_id IS NULL THEN [] ELSE list_filter([{_CHANGED_COLUMNS_SQL}], lambda x: x IS NOT NULL) END AS changed_columns
           FROM n LEFT JOIN o ON o.request_id = n.request_id)
SELECT * FROM c WHERE action = 'inserted' OR len(changed_columns) > 0"""

DUPLICATE_REQUEST_IDS_SQL = """
SELECT request_id, count(*) AS row_count, count(DISTINCT t) AS versions
FROM takedown_requests t GROUP BY request_id HAVING count(*) > 1"""

ORPHAN_DOMAIN_ROWS_SQL = """
SELECT 'null_request_id' AS kind, count(*) AS row_count, 0::BIGINT AS distinct_ids
FROM takedown_domains WHERE request_id IS NULL
UNION ALL
SELECT 'unknown_request_id', count(*), count(DISTINCT request_id) FROM takedown_domains d
WHERE request_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM takedown_requests r WHERE r.request_id = d.request_id)"""

REQUEST_DATE_PARSE_FAILURES_SQL = f"""
SELECT request_date AS raw_value, count(*) AS row_count FROM takedown_requests
WHERE request_date IS NOT NULL AND NOT coalesce({STRICT_DATE_SQL}, false) GROUP BY ALL"""

DOMAIN_REQUEST_PAIRS_SQL = """
SELECT d.request_id, d.domain, r.request_date, r.reporter_name
FROM takedown_domains d JOIN takedown_requests r ON d.request_id = r.request_id"""


def _violations_sql(table: str, cols: dict[str, int]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} < 0 OR {c} >= {2**b}) AS violations FROM {table}"
        for c, b in cols.items()
    )


UNSIGNED_VIOLATIONS_SQL = "\nUNION ALL\n".join(_violations_sql(t, c) for t, c in UNSIGNED_BITS.items())
