"""Preparing text corpora for language-model training: one module per operation.

Every operation takes a DataFrame and returns one; the ``*_job`` functions read
their table from a folder of Parquet tables. Nothing outside this package
depends on it.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run inside tasks travel with the job, so executors need no installed copy of this package.
register_pickle_by_value(sys.modules[__name__])
