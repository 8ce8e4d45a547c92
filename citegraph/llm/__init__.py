"""Preparation of language-model training data: find personal data and
toxicity, remove repeats, mix, count tokens, pack, score, search vectors.

Every module holds one operator on DataFrames; :mod:`citegraph.llm.jobs` runs
them over the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so the executors
# need numpy and pyarrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
