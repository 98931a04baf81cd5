"""orderlake: a Spark-native lakehouse for order event streams.

Raw order messages are landed as Bronze rows, refined into a keyed Silver
table with a row contract and a quarantine, checked by data-quality gates,
and turned into hourly and daily metrics, ETA model features and marts.

Subpackages:

* ``functions``  column-level helpers (time parsing, JSON payloads, rules)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    table and stream readers, table writers and publishing
* ``streaming``  Structured Streaming jobs (landing, refining, metrics)
* ``plans``      the order-domain jobs that compose the operators
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
