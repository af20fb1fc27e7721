"""hydrolake: water-quality lakehouse jobs and profiling operators on Apache Spark.

Raw monitoring data (wide samples, long observations, station CSV text, landing
listings, population rasters) moves through three layers:

* Bronze: raw files landed incrementally and scanned as all-string tables.
* Silver: rows validated by declarative rules; failures are quarantined with
  the names of the rules they broke; a station dimension is derived and
  enriched with population density from a raster.
* Gold: typed, enriched tables written partitioned by station and year.

Every operator takes and returns lazy DataFrames; nothing collects fact rows.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (grouped pandas steps, file
# copies, streaming state) are shipped by value, so executors need not have the
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
