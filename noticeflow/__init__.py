"""Spark analytics for copyright-takedown notices and the web pages they point to.

The package is a set of plain functions over Spark DataFrames:

* ``functions``  -- column expressions (strict dates, month starts, platform
  categories, URL and header helpers, unsigned range checks).
* ``operators``  -- table operators built from those columns (distinct counts
  with null as a value, top-N, share of a group, folding a category tail,
  latest row per key, payload decoding, fetching).
* ``sources``    -- readers and writers: typed CSV exports, the crawl ledger,
  and web archive (WARC) files as a Spark data source.
* ``plans``      -- end-to-end jobs: volume reports, platform targeting,
  integrity checks, ingest, crawl frontier, resumable crawl, archive reading,
  approximate reports and learned models.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
