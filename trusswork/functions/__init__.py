"""Column expressions, and the small helpers that run inside tasks."""

import sys

from pyspark import cloudpickle

# Tasks receive the helpers' code with the job, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
