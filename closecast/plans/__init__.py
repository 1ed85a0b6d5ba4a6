"""Runnable jobs and named queries over a folder of landed and stored tables.

Every query function takes `(spark, base_dir)`, where `base_dir` holds the
tables as `<name>.parquet`, and returns a DataFrame.  Jobs that write use a
fresh :class:`closecast.sources.TableStore` under the session's checkpoint
folder, seeded read-only from `base_dir`, and return the table they wrote.
"""
