"""End-to-end jobs. Each atomically publishes its tables to an output folder and returns its main result.

If ``output_dir`` is omitted, the job publishes to a new folder under ``spark.checkpoint.dir``.
"""
