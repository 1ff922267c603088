"""Operators that prepare text for training language models: filtering, deduplication, mixing, formatting and sharding.

A document table has ``doc_id`` and ``text`` columns and may have others. Unless documented otherwise, an operator
returns all input rows and columns with its output columns appended, replacing any input column of the same name.
Operators may evaluate their input more than once, so it must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
