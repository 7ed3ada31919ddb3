"""Order-to-cash analytics on Spark.

Reports and reusable DataFrame transforms for a distribution business:
net sales and returns, promotions and loyalty, receivables and debt
collection, fulfilment lead times, stock movements and field visits.

Everything is expressed with the DataFrame API so Catalyst can push
filters to the Parquet scan, prune columns and pick join strategies, and
so the same plans run unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
