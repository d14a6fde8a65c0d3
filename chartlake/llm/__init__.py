"""Operators that prepare text corpora for training language models.

A corpus is a DataFrame with an integer `doc_id` and a `text`. Other columns are ignored or passed
through, except that a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
