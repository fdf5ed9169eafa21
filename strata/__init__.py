"""strata: Spark-native analytics jobs for forum comments, page views, weather
readings, web-server logs, graphs, purchases, message streams and colour and
temperature models.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
operators, so Catalyst can push filters into scans, prune columns, pick join
strategies and adapt partitioning at run time. Table-level runners named
``run_<job>(spark, data_dir)`` read the Parquet tables of one folder and call
the job.
"""

__version__ = "0.1.0"
