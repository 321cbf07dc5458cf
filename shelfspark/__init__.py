"""shelfspark: a Spark engine that turns captured retail web pages into a typed,
incrementally maintained product catalogue.

Python code that runs inside Spark tasks (the HTML reader) is shipped with the
task closures, so executors do not need this package installed.
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # an older cloudpickle: the package must then be on executors
    pass
