"""Whole jobs over a folder of raw tables; each query is a function of ``(spark, data_dir)``."""
