"""End-to-end jobs.  Each ``*_job(spark, data_dir)`` reads the catalogue tables
from ``data_dir`` and returns its result as a DataFrame."""
