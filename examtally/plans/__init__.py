"""Load, reporting and publishing jobs, composed from the operators and sources.

Each ``run_<query>`` function takes ``(spark, data_dir)``, runs a job over a directory of raw
tables and returns the result. Any tables it writes go to a new working directory.
"""
