"""Multi-tenant data exports and subscription reporting on Apache Spark."""

import sys

from pyspark import cloudpickle

from sluiceway.clock import RunTime

__all__ = ["RunTime"]

# Pickle the few functions that run inside tasks by value, so the package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
