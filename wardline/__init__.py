"""wardline: risk scoring on hospital tables and streams with Spark.

The package turns raw bedside snapshots, scoring requests, series feeds and visit
notes into typed features, trains and applies models, explains every score by
feature and evaluates scores across cutoffs and cohorts.

Layout:
    sources    readers with declared schemas, payload and series codecs, table writers
    functions  column-expression builders (measurement parsing, text, notes)
    operators  DataFrame -> DataFrame jobs (dedupe, windows, metrics, lookups, prep)
    models     training, scoring and per-feature explanations
    streaming  Structured Streaming versions of the request jobs
    plans      one function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Python UDFs defined in this package are shipped to executors by value, so
    # workers need no installed copy of the package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
