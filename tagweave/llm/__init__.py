"""Corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and never truncate
the input text. Unless documented otherwise, they all follow these conventions:

* There is one output row per input row. Duplicate rows produce identical results, and ids may be
  null or shared by different texts.
* Null text is treated as an empty string, and empty input produces empty output.
* Extra columns are ignored, regardless of name. Filters pass them through unchanged.
* Results do not depend on input ordering or partitioning.
* The input may be scanned multiple times, so it should be materialized or cheap to recompute.
* Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
