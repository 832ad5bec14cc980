"""tallyframe: batch and streaming analytics for retail sales, telemarketing
campaigns, numeric matrix files and incident narratives, built on Spark
DataFrames.

Every job is a function from DataFrames (or a table folder) to a DataFrame.
The heavy lifting is done by Spark's built-in expressions, aggregations,
joins and windows; Python runs only as small vectorised helpers where Spark
has no built-in (Unicode normalisation, float32 text rendering, a bounded
heavy-hitter summary).

Sub-packages:

* ``sources``   - readers and parsers for the raw line tables.
* ``functions`` - column expressions shared by the jobs (patterns, tokens,
  number parsing and rendering).
* ``operators`` - reusable grouped operators (arg-max, exact ranks and
  quantiles, latest-version de-duplication, sequence numbering).
* ``plans``     - the named analyses, one function per job.
* ``sinks``     - text reports and table writers.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
