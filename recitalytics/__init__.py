"""Spark-native analytics for a log of mantra recitation sessions.

The package turns a raw, append-only log of app sessions into audited
tables (cleansed sessions, a daily mart and a lifetime summary), keeps those
tables fresh by date window, and answers analytical and data-quality
questions about the log.  Everything is expressed with the DataFrame API so
that Catalyst plans it and the work is spread over the cluster.

Layout:
    schemas      declared table schemas and table specs
    functions    column expressions (casts, day arithmetic, formatting)
    sources      reading, landing and writing tables
    operators    DataFrame -> DataFrame transformations and checks
    plans        multi-step jobs that write tables (builds, refresh, runs)
    streaming    Structured Streaming versions of landing and rollups
    jobs         one ready-to-run job per named query, taking a data folder
    session      a session configured the way the jobs expect

``python -m recitalytics`` runs a job or the nightly build from the command line.
"""

__version__ = "0.1.0"
