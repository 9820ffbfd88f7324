"""tillroll: retail sales analytics as Spark DataFrame jobs.

The package reads pipe-delimited sales and store lines, or their typed Parquet
forms, and builds reports from Spark's own operators so that Catalyst plans
them: date-range filters, per-key sums, outer joins to store attributes,
deterministic top-k rankings, data-quality checks, sketches and streaming
loads of arriving files.

Layout:
    functions/  column expressions (line splitting, number parsing, dates)
    sources/    readers and writers (Parquet tables, raw text, saved totals)
    operators/  DataFrame-to-DataFrame building blocks
    plans/      one function per report, taking (spark, tables_dir, ...)
    streaming/  Structured Streaming jobs over a folder of arriving files
"""

__version__ = "0.1.0"
