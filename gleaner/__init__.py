"""PySpark jobs for web archives, geospatial point data, text, trade feeds and click logs."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
