"""rivulet: continuous text pipelines on Spark Structured Streaming.

Sources (files, Kafka, rate, archived broker records), sinks (files, tables,
Kafka, console, catalog tables, keyed upserts), a running word count, a
plain copy job, and reproducible text feeds, all as plain functions over
DataFrames. The caller owns the SparkSession.
"""
