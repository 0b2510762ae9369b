"""Money-transfer network analytics on Spark.

Channel feeds of bank transfers are cleaned, each sender and receiver is
resolved to a stable 64-bit party id, and the resulting who-paid-whom graph is
saved as edge and vertex tables and analysed: connected components, PageRank,
triangle hubs, and a party-to-component lookup exported to a key-value store.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers (the fingerprint kernel, the store
# writers) are shipped with the task by value, so executors need no copy of
# this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
