"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries never write to the input directory. Those that run a job create their own tables in the shared
checkpoint directory and return the job's output. ``sql/`` has reference SQL for many of the queries.
"""
