"""Corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Operators read only the columns they reference. Those that pass documents through return the full
input row as a `document` struct, so extra input columns cannot collide with operator columns.

Joins on potentially skewed keys use a materialized table on the lookup side. This lets adaptive
query execution split skewed partitions, so keep `spark.sql.adaptive.enabled` on.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
