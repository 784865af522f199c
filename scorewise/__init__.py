"""scorewise: train, score, evaluate and report on binary classifiers over large Spark tables.

Subpackages:

* ``operators`` - distributed building blocks: exact ranks and running totals, ROC/AUC,
  rank-bin tables, leaf profiles, folds, tree scoring, table cleaning, model fitting.
* ``functions`` - column expressions for report text, numbers and month arithmetic.
* ``sources`` - database and folder sources and sinks, report publishing.
* ``plans`` - ready-made jobs over the scoring tables, each ``(spark, folder) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of landing, scoring and running metrics.
"""

__version__ = "0.1.0"
