"""Stock-price ingestion, cleaning and analytics on Apache Spark.

Four feeds (daily JSON, CSV history, five-minute quotes and trade events) are stored raw in a
bronze layer, parsed and validated into silver, and aggregated into gold tables of daily metrics,
moving averages, volatility and comparisons.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so this package does not need to be installed
# on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
