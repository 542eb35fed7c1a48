"""End-to-end jobs that bind the operators to a folder of tables.

Every job takes ``(spark, folder)``, where ``folder`` holds one
``<table>.parquet`` per input table, and returns a DataFrame.
"""
