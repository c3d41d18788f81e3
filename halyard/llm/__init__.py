"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to a folder of
tables.  Python code that runs on executors is shipped by value, so executors
need only PySpark, numpy, pyarrow and the tokenizer libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
