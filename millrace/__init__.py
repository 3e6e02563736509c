"""millrace: batch text and device-table analytics as plain PySpark DataFrame jobs.

``functions`` holds Column expressions, ``sources`` and ``sinks`` read and write files and
warehouse tables, ``operators`` are composable DataFrame-to-DataFrame steps, ``plans`` are
the end-to-end jobs (each a function of a session and a data folder) and ``streaming``
holds the incremental versions that run as Structured Streaming queries.
"""

__version__ = "0.1.0"
