"""bazaarflow: marketplace data jobs on Spark.

The library audits, processes and reports on an online marketplace's
operational tables (shoppers, sellers, categories, products, orders and their
lines, payments, shipments, carts, reviews and checkout requests), and loads a
dimensional warehouse from them.  Every job is a Spark DataFrame plan: the
tables are read from Parquet, joined, grouped and windowed on the cluster, and
results are returned as DataFrames or written back as Parquet.
"""

__version__ = "0.1.0"
