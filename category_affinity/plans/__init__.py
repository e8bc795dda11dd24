"""Named jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.  Jobs
that write (exports, partitioned appends, history maintenance) write under a
fresh folder of the session's shared checkpoint root and return what they
read back, so their result reflects the stored table.
"""
