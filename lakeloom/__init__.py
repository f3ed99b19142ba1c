"""lakeloom: a small lakehouse toolkit on PySpark.

It loads document-store exports into layered tables, builds an order fact and a
customer dimension, checks data quality and freshness, keeps mirror tables
current from database change records, and answers history and upkeep questions
about the lake.  Everything is expressed with DataFrames, Spark SQL and
Structured Streaming so that Catalyst plans the work and it scales out.
"""

__version__ = "0.1.0"
