"""Operators that prepare a text corpus for training language models.

Cross-document operators take DataFrames with ``doc_id`` (an integer) and ``text``. Per-document operators
are column expressions, which need no shuffle and work on any table. Nothing else in Tallyhouse
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
