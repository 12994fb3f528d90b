"""Operators that turn a text corpus into training data for language models.

A *corpus* is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns may have any name and
are passed through or ignored. An operator's output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
