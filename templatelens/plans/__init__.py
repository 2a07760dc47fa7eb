"""Job entry points. Each job reads its tables from a data directory and returns a DataFrame.

Every public function in these modules takes ``(spark, data_dir)`` and can be run by name from the
command line. Jobs that write output tables also take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
