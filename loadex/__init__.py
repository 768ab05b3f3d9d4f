"""loadex: moving loss-event reporting data between CSV files and typed tables on Spark.

The package loads delimited files into existing tables (by column position or by
header name), replaces or appends table rows, inserts JSON records once per insert
id (in batch and as a stream), exports tables as one CSV file or as shards under a
schema-derived or registered header, and keeps an audit log of every successful run.
Reports over the feed, the stored table, the run log and the insert stream are built
on the same parsing rules.

Layout:
    functions/  column expressions (CSV framing, splitting, casting, formatting, JSON checks)
    sources/    readers and writers of tables and files
    operators/  DataFrame transforms built from those expressions
    plans/      end-to-end jobs (taking tables and paths) and reports, functions of (spark, data_dir)
    streaming/  Structured Streaming variants of the insert and ingest jobs
"""

__all__ = ["session"]
