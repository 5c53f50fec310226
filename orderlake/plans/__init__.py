"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

A job composes sources and operators into one plan; jobs that land data
(bronze, quarantine, silver, gold, published tables, JSON exports) write into
a fresh folder under the cluster's shared `spark.checkpoint.dir` and return
what they wrote, read back.
"""
