"""repotide: code-hosting activity analytics on Spark.

Landed REST responses about users, repositories, commits and issues are flattened into typed raw tables, loaded
incrementally (cursors, anti-joins, per-parent quotas), modelled into staging views and dimension and fact tables,
checked for data quality and summarised into repository activity metrics.
"""

__version__ = "0.1.0"
