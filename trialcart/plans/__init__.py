"""End-to-end jobs over a folder of stored tables.

Each job has the form ``job(spark, root, **options)``: it reads the tables
it needs from ``root`` with their declared schemas and returns the result
DataFrame without running it.
"""
