"""lectern: Spark jobs for an online-course business.

The package turns raw course-catalog, viewing-log, exam, house-sale,
subscriber, subtitle, review, text-message and word-vector tables into
cleaned tables, reports and evaluated models.  Every job is a function of
DataFrames built on Spark's DataFrame, SQL, MLlib and Structured Streaming
APIs, so the same code runs on a laptop and on a large cluster.

Subpackages:

* ``sources``   -- table readers and writers, text and CSV loaders.
* ``functions`` -- column expressions: lenient parsing, formatting,
  tokenisation patterns and vector arithmetic.
* ``operators`` -- reusable DataFrame operators: filtering, cleaning,
  profiling, correlation, encoding, splitting, metrics, model fitting and
  blocked similarity search.
* ``plans``     -- the named jobs, each a function ``(spark, data_dir)``
  that reads its input tables and returns its result DataFrame.
* ``streaming`` -- Structured Streaming ingestion of the view topic and of
  view-log files.
"""

__version__ = "0.1.0"
