"""quarry: batch and streaming analytics for web logs and text, built on Spark DataFrames.

The package turns raw text lines (access logs, visit URLs, IP range rules, free text,
delimited records) into typed tables and answers the usual questions over them: word
counts, top-N per group, requests per province through a range join, dictionary
enrichment and geometric means.  Everything is expressed with DataFrame / SQL operators
so that Catalyst plans it and the work stays inside the JVM.

Layout:

* ``quarry.functions``  column expressions (splitting, IPv4, URLs, numbers, geometric mean)
* ``quarry.operators``  DataFrame -> DataFrame building blocks (dedup, ranking, range join)
* ``quarry.sources`` / ``quarry.sinks``  reading and writing tables, text, JSON, JDBC
* ``quarry.plans``      the jobs, one module per input family
* ``quarry.streaming``  incremental versions of the counting jobs
"""

__version__ = "0.1.0"
