"""sparkwright: Spark-native data-engineering jobs.

Each job is a ``DataFrame -> DataFrame`` function (or a writer that returns what
it wrote) built only from the public PySpark DataFrame, SQL and Structured
Streaming APIs, so Catalyst plans it and the cluster runs it.

Subpackages
-----------
sources    readers: tables, headered/marker CSV, numeric text, JSON arrays,
           monthly file sets, object listings, JDBC ranges
sinks      writers: typed table replace, append, documents, month partitions,
           per-month CSV artifacts, keyed upserts, report documents
functions  column expressions: emoji stripping, time labels, period paths,
           array element rules, notification decoding
operators  relational building blocks: top-k, rank filters, rows at the
           maximum, conditional aggregates, percentiles, constraint checks,
           positional windows, multiset reconciliation
streaming  file-arrival streams, alert rules, change feeds, arrival gates
plans      the named jobs of each domain (rooms, census, calorie, arrays,
           rentals, reviews, apps, logs, trips)
"""

__all__ = ["session", "sources", "sinks", "functions", "operators", "streaming", "plans"]
