"""Spark-native analytics for home-monitoring sensor data.

Gas-sensor boards (seven metal-oxide resistances, temperature, humidity) and
room motion sensors report readings for many housing units.  The package turns
those readings into data-quality profiles, calendar coverage, smoothed and
drift-corrected channels, Hotelling T² activity scores and hourly or daily
activity maps.

Layout:

* ``sources``   -- declared schemas, table readers, writers and model storage.
* ``functions`` -- column expressions (UTC calendar parts, NaN handling, flags).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- end-to-end jobs, each taking a SparkSession and a table folder.
* ``streaming`` -- Structured Streaming versions of the ingest and alert jobs.
"""

import sys

from pyspark import cloudpickle

from homesignal.sources.schemas import GAS_CHANNELS, ROOMS

# Python functions that run inside tasks (grouped pandas functions) travel by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["GAS_CHANNELS", "ROOMS"]
