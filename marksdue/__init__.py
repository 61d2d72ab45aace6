"""Spark-based backlog reports on classes whose marks teachers have yet to enter.

The library has two layers. Transformations take and return DataFrames. Jobs take
``(spark, data_dir)``, read their input tables from that directory and return a DataFrame. Jobs
that write output also accept ``out``, which defaults to a new directory under the shared
checkpoint directory.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
