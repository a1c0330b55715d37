"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames of documents. Functions that run
inside tasks are shipped to the Python workers by value, so the executors need
no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
