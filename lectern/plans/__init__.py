"""Named jobs.  Each public job is a function ``(spark, data_dir) -> DataFrame``."""
