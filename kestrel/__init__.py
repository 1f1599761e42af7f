"""kestrel: supervised learning and feature selection on Spark.

The library turns raw landing-folder lines (tab-separated training and scoring
files, LIBSVM selection files) into typed DataFrames, trains and applies eight
Spark ML model families per dataset, and ranks features by mutual-information
criteria or by an L1-penalty search.  Everything is expressed with DataFrame
operations and Spark ML estimators so Catalyst and the cluster do the work.

Sub-packages:

* ``sources``   -- table readers, line parsers and validators, file sinks
* ``functions`` -- reusable Column expressions (number grammar, entropy terms)
* ``operators`` -- label dictionaries, model training/scoring, feature selection
* ``plans``     -- end-to-end jobs of the form ``job(spark, folder) -> DataFrame``
* ``streaming`` -- Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
