"""Named queries: each takes a session and a directory of input tables, and returns one DataFrame.

A query is self-contained. It derives what it needs from the raw inputs, and any table that it
writes goes to a new scratch directory. Scheduled jobs should call `quayside.jobs` and
`quayside.streaming` with persistent storage locations instead.

The `*_sql` modules implement the same queries in DuckDB SQL, as an independent check.
"""
