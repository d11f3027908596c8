"""Entry points for all jobs and analyses, each taking a Spark session and an input folder.

Each reads the raw tables and returns a DataFrame, so no existing warehouse is required. Jobs that
write data use a new folder under ``spark.checkpoint.dir``. To work with a persistent warehouse,
call the underlying functions directly.
"""
