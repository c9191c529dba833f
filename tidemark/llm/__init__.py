"""Text preprocessing operators for language model training data.

Documents are DataFrames with `doc_id` and `text` columns. Unless documented otherwise, an operator
returns one row per input row, preserves all input columns and appends its result columns.
A result column overwrites an input column of the same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
