"""rollcall: multi-year school census analytics on Spark.

The library turns the yearly tables of a school census (school profile,
facilities, teachers and enrolment by grade and gender) into two additive
fact tables -- a segment fact of base-year resources aligned with next-year
enrolment, and a grade-to-grade cohort fact -- and answers policy questions
over them: weighted measures at any filter level, rollups, transition rates,
correlations, trends, rankings, action zones and data-quality checks.

Every step is a lazy DataFrame transformation built from Spark's own
functions, so the same code runs on a laptop or a cluster. Only sinks and
callers trigger work.

Layout:

* ``sources``   -- declared table schemas, census scans, CSV exports
* ``functions`` -- column builders: decoding, flags, row sums, ratio policies
* ``operators`` -- generic DataFrame operators: period alignment, rollups,
  statistics, ranking, reshaping, quality checks
* ``plans``     -- the census recipes composed from the operators
* ``streaming`` -- incremental per-school enrolment totals
* ``jobs``      -- one ``(spark, root)`` function per job
"""

__version__ = "0.1.0"
