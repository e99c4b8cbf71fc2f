"""feedlens: product analytics for a feed-and-messenger app, as Spark jobs.

The package turns raw event tables (feed actions and messages) into the
numbers a product team watches: A/B experiment verdicts, a daily rollup by
audience segment, seasonal anomaly alerts and a day-over-day KPI digest.
Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one plan per job and the work is spread over the cluster.

Subpackages:

* ``sources``   - declared schemas, table readers, validated ingest,
                  day-partitioned stores and the chat outbox.
* ``functions`` - column-level helpers: day ranges, text formatting,
                  tail probabilities, user hashing.
* ``operators`` - DataFrame operators for experiments, ETL, time series
                  monitoring and reporting.
* ``plans``     - ready-to-run jobs that read a folder of tables and return
                  the result of one question.
* ``streaming`` - the metric series as a Structured Streaming query.
"""

__version__ = "0.1.0"
