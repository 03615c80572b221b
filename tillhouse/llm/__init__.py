"""Operators that prepare a text corpus for training language models.

They take DataFrames with a long `doc_id` and a string `text`, and read no other column unless
their docstring says so. Null text is treated as empty, and null is a valid id.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
