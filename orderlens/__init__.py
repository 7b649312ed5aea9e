"""orderlens: delivery-marketplace order analytics on Spark.

Turns messy order exports (landed export tables or raw spreadsheets) into one
clean typed schema and computes revenue, margin, customer, vendor, logistics
and operational-risk figures, alerts and reports as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
