"""End-to-end jobs over the named input tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from `data_dir` and returns its result lazily.  Jobs that
run a stream write into a fresh folder under the session's shared
checkpoint directory and return the sink read back as a table.
"""
