"""trestle: restaurant, student-portal and real-estate data jobs on Spark.

The package turns three small operational database designs into Spark jobs:
validated loading under declared constraints, key changes that propagate
along foreign keys, maintained subtotals (batch and streaming), and the
reporting, geographic and text searches those databases were built for.

Layout:

* ``sources``   -- declared table schemas, readers and writers
* ``functions`` -- column expressions (amounts, clocks, text analysis, geo)
* ``operators`` -- reusable DataFrame-to-DataFrame building blocks
* ``plans``     -- the jobs, one function per report or load
* ``streaming`` -- Structured Streaming forms of the incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
