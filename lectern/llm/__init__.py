"""Operators that prepare text collections for training language models.

Each module holds one operator: a general function over DataFrames, and a
job ``(spark, data_dir)`` that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions that run in executors travel with their tasks, so executors need
# no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
