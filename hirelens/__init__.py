"""hirelens: job-posting analytics on Spark.

Landed search results (nested posting records, the page log of each paged
download, the logged search specs and skill taxonomies) are turned into a clean
``jobs`` table and a ``job_skills`` table, and a set of reports, data-quality
checks, incremental and streaming jobs run on top of them.  Everything is
expressed with DataFrame operations so Catalyst plans it and it scales out.

Package layout:

* ``sources``   -- declared schemas, table readers, raw JSON batch files
* ``functions`` -- Column -> Column helpers (parsing, cleaning, skill matching)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- whole jobs over a folder of tables, one function per job
* ``streaming`` -- Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
