"""quarry: pattern mining over large tables and streams on Apache Spark.

Review analytics, frequent itemsets, graph communities, stream summaries
(Bloom filter, Flajolet-Martin, reservoir sampling) and BFR clustering,
each written as DataFrame / Spark SQL / Structured Streaming plans.

Layout:

- ``quarry.sources``   declared schemas, readers, ingest jobs and report sinks
- ``quarry.functions`` column-expression helpers (hashing, text cleaning, vectors)
- ``quarry.operators`` DataFrame-in, DataFrame-out operators
- ``quarry.plans``     end-to-end jobs over a folder of tables, with SQL statements
                       of what each job returns where SQL can state it
- ``quarry.streaming`` Structured Streaming forms of the stream summaries
"""

__version__ = "0.1.0"
