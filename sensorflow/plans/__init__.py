"""Jobs: each takes a session and a folder of tables and returns a DataFrame.

A job composes the stage functions of ``sensorflow.operators`` over the
tables it reads, writes what it must write under the session's shared
folder, and returns its result lazily where it can.  Beside each job sits a
DuckDB statement that states the same result over the same tables, used as
an independent check.
"""
