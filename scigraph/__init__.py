"""Spark-native analytics over scholarly graphs.

Papers, authors, institutions, venues and fields of study form a heterogeneous
graph.  This package reads a graph snapshot with fixed schemas and turns it into
co-authorship and citation networks, degree and trend reports, embedding-based
similarity and recommendations, and text labelling over whole tables.  Every
operator is a function from DataFrames to a DataFrame; nothing is collected to
the driver except scalars such as a seed vector or a row count.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's Python helpers (the vector codec, text folding, block
# scoring) inside the pickled functions, so executors need no separate install.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
