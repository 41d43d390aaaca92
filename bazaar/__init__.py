"""bazaar: marketplace order analytics on Apache Spark.

Batch and streaming jobs over a marketplace's orders, items, payments,
products, customers and sellers: landing and decoding, cleaning, the nine
business rules, data-quality reports, metrics, approximate sketches and
models. Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst plans, prunes and pushes down.
"""

__version__ = "0.1.0"
