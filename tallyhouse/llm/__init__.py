"""Corpus preparation for LLM training: archives, filtering, deduplication, mixing and sharding.

Unless documented otherwise, an operator returns one row per input row, including duplicates,
treats null text as empty and a null id as a regular id, and returns empty output for empty input.
Other columns pass through, but are overwritten if they share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need only NumPy, pandas and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
