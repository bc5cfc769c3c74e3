"""Whole jobs: read the ledger, run the reports, write every output.

Each job writes with overwrite semantics (whole tables, or single partitions
with dynamic partition overwrite), so a re-run after a failure replaces its
outputs instead of appending copies.  Output folders are arguments; callers on
a cluster pass a shared location.
"""
