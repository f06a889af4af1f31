"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and a
job taking ``(spark, folder)`` that applies it to the stored tables.  The
package is shipped to executors by value, so workers need not have it installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
