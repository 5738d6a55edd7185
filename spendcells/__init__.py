"""Spark pipeline that builds customer spending segments from card transactions.

Raw files are ingested (Bronze), cleaned (Silver) and aggregated by customer, month and category
(Gold). The Gold table is validated, exported, loaded into a typed warehouse table, and used
for segmentation analytics.
"""

__version__ = "0.1.0"
