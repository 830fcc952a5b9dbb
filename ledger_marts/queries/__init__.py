"""Ready-made queries on an extract of the warehouse.

Each takes a session and the extract's folder and returns a DataFrame. Further arguments default to
the reporting calendar in :mod:`ledger_marts.queries.defaults`. A query that stores something works
in a scratch warehouse of its own and returns what it reads back; the extract is never changed.
"""
