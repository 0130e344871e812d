"""quarry: table preparation, profiling and sales/bike-share analytics on Spark DataFrames.

Every public function builds a lazy DataFrame plan; nothing is collected to the
driver. Subpackages:

* ``quarry.sources``   – readers and writers (Parquet tables, CSV, zipped CSV, xlsx workbooks)
* ``quarry.functions`` – Column-expression helpers (code dictionaries, calendar parts, words)
* ``quarry.operators`` – general DataFrame operators (preparation, profiling, row index,
  KPIs and ranking)
* ``quarry.plans``     – the analyses: one function per report, taking ``(spark, folder)``
* ``quarry.streaming`` – Structured Streaming versions of the continuously updated reports
"""

__version__ = "0.1.0"
