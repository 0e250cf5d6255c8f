"""Reporting jobs. Each public job takes (spark, root), reads the tables stored
under `root` and returns a DataFrame; the DataFrame-level steps it is built from
are plain functions in the same module. SQL constants beside a job state the
same result in standard SQL and serve as its test."""
