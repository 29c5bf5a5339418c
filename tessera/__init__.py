"""tessera: retail and regional-migration analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - reading the landed tables, file fingerprints, workbook cells,
                  audited loads and exports.
* ``functions`` - column expressions shared by many jobs (white-space trimming,
                  report-cell parsing, p-value helpers).
* ``operators`` - reusable distributed building blocks: exact global ranks,
                  prefix sums and percentiles, concentration measures and
                  rank-based hypothesis tests.
* ``plans``     - the analyses themselves, one module per subject, each
                  exposing DataFrame -> DataFrame operators plus
                  ``(spark, folder)`` jobs that read the tables and run them.
* ``streaming`` - Structured Streaming versions of the landing and monthly
                  sales jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
