"""Operators for preparing language-model training data.

Each module holds one operator over plain DataFrames; ``quarry.llm.queries``
binds them to a folder of Parquet tables. Nothing else in the package imports
this one.

Functions that run inside tasks are shipped with the task by value, so Python
workers run them even where the package itself is not installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
