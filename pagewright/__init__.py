"""pagewright: keyed ingestion and its analytics as Spark jobs.

Subpackages: ``sources`` (stores, raw zone, source specs), ``operators``
(DataFrame -> DataFrame steps), ``functions`` (column, JSON and action
helpers), ``plans`` (jobs over a folder of stores) and ``streaming``
(Structured Streaming jobs).
"""

__version__ = "0.1.0"
