"""tasador: property-listing analytics on Spark.

Turns raw scraped listing snapshots into a cleaned silver table, a star schema
and market views (median price, price per m2 and gross rental yield by zone),
with profiling tools for the raw data. Everything runs as Spark DataFrame plans.
"""

from tasador.config import RunConfig

__all__ = ["RunConfig"]
