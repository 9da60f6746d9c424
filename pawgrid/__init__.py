"""pawgrid: pet-business location analytics as composable Spark DataFrame jobs.

The library turns raw business listings, licence registers, census sheets and
daily pet registration counts into clean store and district tables, then
scores districts with a convenience index (PCI) and district/category pairs
with a store attraction index (SAI).

Layout:
    functions/  Column -> Column helpers (text, hours, payloads, HTML)
    operators/  DataFrame -> DataFrame building blocks (filters, quantiles,
                geometry, ids, scoring)
    sources/    table reading and the table store the jobs write to
    plans/      end-to-end jobs taking (spark, root) and returning a DataFrame
    streaming/  the Structured Streaming registration ingest

Run a job from the command line with ``python -m pawgrid JOB ROOT --out PATH``.
"""

__version__ = "0.1.0"
