"""opencatalog: open-data catalog jobs on Spark.

Functions that run inside Python workers (record splitting, JSON comparison)
are defined in this package; they are pickled by value so that executors run
them without the package being installed there.
"""

from pyspark import cloudpickle as _cloudpickle

import opencatalog as _self

_cloudpickle.register_pickle_by_value(_self)
