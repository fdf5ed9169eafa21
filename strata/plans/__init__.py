"""End-to-end jobs, one module per subject. Each job is a function of input
DataFrames; ``run_<job>(spark, data_dir)`` applies it to the Parquet tables in
``data_dir``. Where a job's result can be stated in SQL, the module also holds
that statement (``<JOB>_SQL``) as an independent check of the job."""
