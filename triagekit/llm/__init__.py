"""Preparing text and embeddings for language-model training.

Each module holds one operator on DataFrames and the job that applies it to
the stored tables.  Functions sent to executors travel by value, so worker
machines need the Python libraries but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
