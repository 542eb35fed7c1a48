"""tidemill: change-log, stream and text-file analytics on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` functions:

* ``tidemill.sources``   readers for change envelopes, topics, line streams and text files
* ``tidemill.functions`` column expressions (strict parsing, tokens, labels, time)
* ``tidemill.operators`` change-log replay, joins, aggregates, running and window operators
* ``tidemill.sinks``     text, routed, upsert-table, JDBC, topic and warehouse writers
* ``tidemill.streaming`` Structured Streaming forms with checkpoints and idempotent sinks
* ``tidemill.plans``     end-to-end jobs that bind the operators to a folder of tables
"""

__version__ = "0.1.0"
