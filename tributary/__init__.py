"""tributary: clickstream ingestion and analytics on Spark.

Framed Avro messages are read from a keyed message log (Kafka, or a folder of
Parquet files with the Kafka source's columns), decoded across schema versions,
filtered and appended exactly once to lakehouse tables, then analysed with
DataFrame jobs. Every transformation is a plain ``DataFrame -> DataFrame``
function so the same code serves batch and streaming runs.

Sub-packages:

* ``sources``   - tables, the message log and the schema registry.
* ``functions`` - column expressions: frame headers, Avro encoding, time.
* ``operators`` - DataFrame transformations: decoding, log maintenance,
  analytics, approximate statistics, table maintenance.
* ``streaming`` - Structured Streaming jobs: ingestion, windows, state.
* ``plans``     - named end-to-end jobs that read tables under a root folder.
"""

__all__ = ["session"]
