"""Card price estimation on Spark: dump ingestion, gold features, models, evaluation.

Python functions of this package that run inside Spark tasks (pandas UDFs,
``mapInPandas`` batch functions) are shipped to executors by value, so the
package does not have to be installed on the cluster's workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
