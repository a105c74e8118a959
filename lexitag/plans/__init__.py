"""Runnable jobs over a folder of Parquet tables; each public function takes ``(spark, tables_dir)``.

Functions whose parameters have defaults reproduce the documented example run of the job
(a window, a rule or a day); the operators they call take every parameter explicitly.
"""
