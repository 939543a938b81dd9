"""Text corpus preparation for LLM training: filtering, deduplication, tokenization, search and packing.

The operators take DataFrames with an integer ``doc_id`` and a string ``text``. Nothing else in the library depends on
this package. Its task functions are pickled by value with each job, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
