"""lexitag: topic finding and tagging over free-text notes and emails, as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared table schemas, readers and writers.
* ``functions`` - Column-level building blocks (text cleaning, segmentation, vectors, ids).
* ``operators`` - DataFrame-to-DataFrame operators (ingestion, enrichment, rules, search,
  tagging, training, metrics, reports).
* ``plans``     - runnable jobs over a folder of tables, each taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of note ingestion and topic tagging.
"""

__version__ = "0.1.0"
