"""Ready-made jobs: each reads the standard tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **parameters)``.
"""
