"""Training-data operators over text corpora.

Each module holds one operator on DataFrames and a job ``(spark, location)``
that applies it to a whole stored table.  Texts reach Python in Arrow batches
and are handled as flat numpy arrays (``words``, ``tokens``); Spark does the
partitioning, shuffling and spilling.
"""
