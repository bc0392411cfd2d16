"""DataFrame -> DataFrame transformations, rollups, rankings and checks.

Operators take DataFrames and plain parameters and return lazy DataFrames;
they never collect table rows and never write.  Writing lives in
``recitalytics.sources`` and ``recitalytics.plans``.
"""
