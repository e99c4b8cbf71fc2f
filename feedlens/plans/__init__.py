"""Ready-to-run jobs: each reads a folder of tables and answers one question.

Every job takes ``(spark, tables_dir, **parameters)`` and returns a lazy
DataFrame; parameters default to a worked example over the sample tables.
Where a job's result can be stated in SQL, the module keeps that SQL beside
it (``*_SQL`` constants) so tests can check the job against DuckDB.
"""
