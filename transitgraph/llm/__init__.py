"""Operators that turn a text corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text``. Row-wise operators preserve all rows and columns, overwriting any
column that has the same name as an output column. Operators that compare rows document their own output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
