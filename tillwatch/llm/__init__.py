"""Prepare text corpora for language model training.

Operators take a DataFrame with `doc_id` and `text` unless documented otherwise. Spark handles
partitioning, joins and grouping; NumPy processes size-bounded Arrow batches within each task.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
