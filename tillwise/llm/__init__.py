"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to whole tables. A null text always counts as an empty one.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with the job, so Python workers need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
