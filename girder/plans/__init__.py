"""Jobs: each reads the tables of a data folder, runs its operators and
returns the result (storing it first where the job maintains a table).

Every job has the signature ``job(spark, root) -> DataFrame`` where ``root``
is the folder holding one ``<table>.parquet`` per table.
"""
