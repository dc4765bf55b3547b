"""Spark-native cleaning and normalization of dirty employee records.

The library turns a raw, all-text employee feed into audited third-normal-form
tables and a joined wide dataset. Every step is a ``DataFrame -> DataFrame``
operator made of built-in Spark expressions, so the same code runs on a laptop
and on a cluster.

Subpackages:

* ``functions``  column expressions: missing markers, numbers, dates, text.
* ``sources``    reading tables and CSV lines, workspace and CSV writers.
* ``operators``  reusable table operators: dedup, filters, numbering,
                 profiling, constraint audits, dimensional modelling.
* ``plans``      the cleaning chain, the staging model and the full load.
* ``streaming``  the same load driven by Structured Streaming.
* ``jobs``       one function per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
