"""A PySpark warehouse for product catalogues and customer reviews.

Fetched pages become raw *bronze* tables, cleaned *silver* tables and a *gold* star schema; reports, models and
streaming jobs build on those layers.
"""

__version__ = "0.2.0"
