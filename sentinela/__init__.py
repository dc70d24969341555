"""Incremental loading of keyed weekly surveillance series on Spark.

From a territorial report and a table of progress cursors, work out which
weeks each (place, disease) still lacks, fetch and land them, parse the raw
zone against a declared schema, set aside malformed lines and upsert the
newest row per key into the weekly facts table, in batch or as a stream.
"""

__version__ = "0.1.0"
