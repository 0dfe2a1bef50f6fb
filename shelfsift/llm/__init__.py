"""Operators that prepare a text corpus for training language models.

Row-wise operators add their columns to the input, replacing any of the same name.
The others read only the specified columns, so additional columns may have any name.

The package is pickled by value and shipped with each task, so executors do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
