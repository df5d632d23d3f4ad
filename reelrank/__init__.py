"""reelrank: movie-rating analytics on Apache Spark.

Loads movie catalogues, ratings and tags, keeps stored tables up to date from
incoming delimited feeds, publishes popularity and per-genre statistics, trains
matrix-factorisation models, finds similar movies from latent or TF-IDF
features and scores real-time suggestions from a stream of ratings.

Operators are plain functions from DataFrames to DataFrames
(:mod:`reelrank.operators`), with I/O at the edges (:mod:`reelrank.sources`),
column expressions in :mod:`reelrank.functions`, runnable jobs over a folder of
tables in :mod:`reelrank.plans` and Structured Streaming jobs in
:mod:`reelrank.streaming`.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's functions to Python workers by value, so pandas-backed
# operators run whether or not reelrank is installed on the executors.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
