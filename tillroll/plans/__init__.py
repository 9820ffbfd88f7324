"""Reports and jobs.  Each query function takes (spark, tables_dir, ...)
and returns a DataFrame; DataFrame-level functions beside them do the work."""
