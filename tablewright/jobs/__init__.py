"""Named jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Each
job reads only the tables it needs and returns a DataFrame; jobs that also
write (loads, exports, publishing) write beneath the session's shared
checkpoint folder, in a fresh run folder per call.
"""
