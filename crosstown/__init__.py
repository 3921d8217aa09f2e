"""Topic networks, taxi trips, planar geometry and classifiers as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run on executors are serialized with the task,
# and the package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
