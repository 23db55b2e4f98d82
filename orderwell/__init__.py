"""orderwell: a Spark-native order and trip analytics warehouse.

The library turns raw trip meter records, landed daily-weather documents and
retail order exports into a layered warehouse (raw, staging, dimension, fact and
mart tables), with data-quality checks, report analytics and repeatable test-data
operators (seeded sampling, dense surrogate keys and defect injection).

Every operator is a function from DataFrames to a DataFrame made of Spark
built-in expressions, so Catalyst plans the work and Spark distributes it.
"""

__version__ = "0.1.0"
