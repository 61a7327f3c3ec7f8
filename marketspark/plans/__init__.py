"""Whole jobs over a folder of input tables.

Every public function takes ``(spark, data_dir, ...)``: it reads the input
tables of ``data_dir`` with their declared schemas, runs the operators,
writes the tables the job maintains (under ``warehouse``, or a new folder in
the cluster's shared checkpoint folder when none is given) and returns the
job's result as a DataFrame. Parameters that name a date default to the
newest date found in the relevant table, and run times default to midnight
after the run date, so that a default run is repeatable.
"""
