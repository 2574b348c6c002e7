"""Batch jobs. Each takes a session and the location of its inputs, and returns its result.

`inputs` is a folder of `<table>.parquet`, or a mapping from table names to locations. Jobs that
store something also take `output`, a folder; without one they write to a new scratch folder.
The folder `sql` restates most results in DuckDB SQL, and the tests hold the jobs to it.
"""
