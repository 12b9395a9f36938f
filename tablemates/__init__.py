"""Member, ticket, survey and discussion-group analytics for event communities, on PySpark.

The layers, from the bottom up:

- ``functions``: column expressions for addresses, dates, ticket titles, topics and field maps.
- ``scaling``: joins, ordered scans and graph steps that stay balanced when one key dominates.
- ``sources``: declared schemas, readers for tables and raw exports, and the output folder.
- ``operators``: the community's logic, as functions from DataFrames to DataFrames.
- ``models``: clustering, projection and prediction.
- ``plans`` and ``streaming``: runnable jobs that take a session and an input folder.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few NumPy helpers that run in tasks travel with the task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
