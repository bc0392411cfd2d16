"""Reading, landing and writing tables.

All table I/O of the package goes through this module and
``recitalytics.plans.refresh``, so the models and checks stay independent
of the storage format.  Tables are Parquet directories under a warehouse
root laid out as ``<root>/<layer>/<table>``.
"""
