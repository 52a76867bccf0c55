"""tallyclean: data-quality profiling, repair and sales reporting for retail order lines on Spark.

The library is a set of DataFrame-to-DataFrame operators and Column builders:

* ``sources``   read and write the raw CSV feed, stage tables, manifests and exports;
* ``functions`` Column builders for trimming, title-casing, number and date parsing
  and the row-level quality predicates;
* ``operators`` defect injection, quality profiling, cleaning, constraint checks and reports;
* ``plans``     whole runs (load, profile, clean, validate, report, export) and the
  per-query jobs that read a folder of Parquet tables;
* ``streaming`` Structured Streaming versions of the feed load, cleaning and profiling.
"""

__version__ = "0.1.0"
