"""Jobs: each reads the tables of a landing folder and runs one operator.

A job takes ``(spark, root)``, where ``root`` holds the tables as
``{root}/{name}.parquet``, and returns a lazy DataFrame.
"""
