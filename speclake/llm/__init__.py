"""Operators that prepare a text corpus for training language models.

They operate on `documents`, a DataFrame with an integer `doc_id` and a string `text`. Operators that add columns
preserve the input columns, overwriting only those that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
