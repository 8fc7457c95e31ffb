"""gradebook: academic transcripts to a star-schema warehouse and reports, on Spark.

The package turns scanned transcript documents into student and course
records, maintains an eight-table star schema from them (in one batch or
incrementally, batch by batch or as a stream) and answers thirty reports
on grade averages, pass rates, grade distributions, cohorts and semester
trends.  Every step is a DataFrame transformation that Catalyst plans.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
