"""Order and inventory analytics on Spark.

Reports, integrity checks, request batches (reservations, new orders, status changes),
imports, exports and streams over the shop tables, all expressed as DataFrame jobs.
"""

__version__ = "0.1.0"
