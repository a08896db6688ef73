"""clicklens: clickstream and ad-feed analytics on Spark.

The library turns raw online-retail site actions, user, product and city
dimensions and an ad-click feed into session, page-conversion, category,
area and ad reports.  Every job is a declarative DataFrame plan so that
Catalyst prunes columns, pushes filters into the Parquet scan and picks
join strategies; the ad feed runs as a Structured Streaming job.
"""

from clicklens.params import TaskParams

__all__ = ["TaskParams"]
__version__ = "0.1.0"
