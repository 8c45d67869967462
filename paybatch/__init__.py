"""Spark jobs that validate, reconcile, repair and answer 240-byte fixed-width
benefit-payment batch files.

Every job is a DataFrame transformation over whole tables of inbound files:
nothing is done one file at a time on the driver.  The layers are

* ``sources``    - files as rows: unpack, audit, sanitise, frame, charsets, lots
* ``functions``  - Column helpers for fixed-width slicing, parsing and padding
* ``operators``  - record checks, reconciliation, return files, repair, rollups
* ``plans``      - end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming``  - Structured Streaming intake over watcher notifications
* ``sinks``      - ordered fixed-width text, JSON and CSV writers
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
