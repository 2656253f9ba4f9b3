"""Jobs that modify or publish tables.

Each job has an entry point `(spark, source, output=None)`. It reads input tables from the `source` directory and
writes all output to the warehouse at `output`, or to a new warehouse if `output` is omitted.
"""
