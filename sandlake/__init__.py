"""sandlake: a PySpark library for a keyed stream of ranking records and the lake built from it.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame operators),
``sources`` (tables and zones), ``plans`` (jobs and named queries), ``streaming``
(Structured Streaming ingest and summaries).
"""

__version__ = "0.1.0"
