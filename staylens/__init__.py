"""staylens: profiling, cleaning and reporting on hotel reservation data with Spark.

The package is organised by role:

* ``staylens.sources``   - reading and writing tables, CSV folders and raw extract files
* ``staylens.functions`` - column expressions (casts, date parsing, month names, rounding)
* ``staylens.operators`` - DataFrame -> DataFrame building blocks (profiles, reports, change feed)
* ``staylens.plans``     - end-to-end batch jobs composed from the operators
* ``staylens.streaming`` - Structured Streaming versions of the jobs
* ``staylens.jobs``      - one callable per named job, ``(spark, tables_dir) -> DataFrame``
"""

__version__ = "0.1.0"
