"""Ready-to-run jobs. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

Jobs that write files also take ``output``, the root path under which they publish a new release. It
defaults to a folder inside ``spark.checkpoint.dir``, and each release's path is logged.
"""
