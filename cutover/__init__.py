"""cutover: move data from a legacy schema to its replacement on Spark, and prove nothing was lost.

The library is organised as

* ``sources``   – reading extracts, declared schemas, the run workspace and its append-only tables;
* ``functions`` – column expressions: SQL type text, value text forms, XML field extraction;
* ``operators`` – DataFrame-in/DataFrame-out building blocks: enum translation, mapped copy,
  retirement audit, compatibility views, reconciliation, XML lookups, shape checks, run records;
* ``plans``     – the concrete migration jobs of the bank and loan systems, wired from the operators;
* ``streaming`` – the copy and the retirement as Structured Streaming jobs.

Every operator is a lazy DataFrame plan built from Spark's own expressions; only counters and
bounded previews reach the driver.
"""

__version__ = "0.1.0"
