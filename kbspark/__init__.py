"""kbspark: help-centre articles and support tickets turned into searchable, embedded tables on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators and ``Column`` helpers that compose with
``df.transform``. Storage is touched only by :mod:`kbspark.sources`, :mod:`kbspark.sinks`,
:mod:`kbspark.plans` and :mod:`kbspark.streaming`.
"""

__version__ = "0.1.0"
