"""Schema-driven ingestion of feeds and tables as Spark jobs.

Functions that run on executors (the Arrow decoder, the schema resolution
UDF) are pickled by value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
