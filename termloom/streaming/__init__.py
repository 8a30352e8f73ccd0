"""Streaming jobs that process files as they arrive in a table's folder.

There is no watermark, so late rows are never dropped and duplicates are never counted twice.
Spark's state store holds the deduplication state and running aggregates. Each job takes the same
``data_dir`` and ``output_dir`` as a batch job, and ``pace`` controls whether it stops after
processing the available data. Restarting with the same output folder resumes from the checkpoint.
"""
