"""tidewell: Spark DataFrame and Structured Streaming jobs for fan-sentiment streams,
subtitle corpora, training logs and small image tables.

Layout:
  sources/    readers for the raw tables and files, and stage writers
  functions/  column expressions (text cleaning, parsing, hashing)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs taking (spark, data_dir)
  streaming/  Structured Streaming jobs (listener, scoring, window means)
"""

__all__ = ["session"]
