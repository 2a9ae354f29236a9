"""mixtab: binary classification of large tables that mix numeric and categorical columns, on Spark.

The library encodes categorical columns (frequency-ordered vocabularies, one-hot blocks), assembles feature
vectors, fits L2-penalised logistic regression, tunes it by cross-validated ROC AUC, saves and reloads the
fitted encoder and model, and scores and evaluates held-out tables.  It also parses raw CSV lines landed by
field offices into typed records, in batch and as a restartable stream.

All heavy work runs as Spark DataFrame jobs and stock ``pyspark.ml`` stages; only vocabularies, weights and
metrics reach the driver.
"""

import sys

from pyspark import cloudpickle

from mixtab.spec import FeatureSpec

# Functions of this package that run in Python workers (grouped-map and stateful pandas functions) are
# shipped by value, so executors need only PySpark, NumPy and pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["FeatureSpec"]
