"""Building blocks of a training-data pipeline for language models.

Each module holds one operator as a function from DataFrames to a DataFrame:
near and exact de-duplication, language identification, quality and language
model scoring, URL rules, licence notices, source mixing and packing.
``queries`` applies them to whole tables.

Task-side functions are shipped by value, so executors need NumPy and pyarrow
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
