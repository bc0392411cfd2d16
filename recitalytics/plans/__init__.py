"""Jobs that write tables: audited window builds, refreshes and whole runs.

Each step computes its output and stages it as Parquet in a fresh folder
under the cluster's shared checkpoint folder (cutting the lineage),
audits the staged rows, and only then writes.  A failed audit therefore
leaves storage untouched, a lost executor recomputes from the staged
files, and a rerun of any step rewrites the same partitions with the same
rows.
"""
