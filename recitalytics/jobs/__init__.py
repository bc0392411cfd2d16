"""Ready-to-run jobs, one per named query.

Each job takes a Spark session and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.  Parameters a
job needs (a date window, a reference day, the run time) default to values
derived from the data by Spark itself, such as the span of event days or the
latest landing time, so that every job covers the whole log.  Jobs that
write keep their tables under the cluster's shared checkpoint folder.

Beside several jobs sits an ``..._SQL`` constant: the same result stated in
plain SQL over the source tables, used by the tests as an independent check.
"""
