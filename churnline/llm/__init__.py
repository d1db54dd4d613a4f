"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer `doc_id` column and a `text` column. Null text is
treated as empty. Other columns are ignored or passed through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
