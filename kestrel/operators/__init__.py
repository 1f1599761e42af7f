"""DataFrame-to-DataFrame operators: labels, models, information criteria, lasso.

* ``labels``      -- label dictionaries by frequency, encoding and decoding
* ``models``      -- the eight-model registry, per-dataset fits, scoring, save and load
* ``information`` -- mutual-information relevance and the greedy criteria
* ``lasso``       -- the L1 penalty search and penalty paths
* ``selection``   -- several methods on one table, and the report lines
"""
