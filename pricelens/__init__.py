"""pricelens: compare supplier price lists at scale on Apache Spark.

The library turns raw spreadsheet rows of many supplier price lists into one
comparison: every item code is normalised, the cheapest offer per item is kept
under a fixed tie rule, and the winners form an order worksheet.  Order
quantities and corrections arrive as an edit log; totals per supplier, combined
and per-supplier order exports and resumable snapshots follow from it.  Tables
extracted from PDF price lists can feed the same comparison.

Every operation is a plain function from DataFrames to DataFrames (or Columns),
so any Spark table can be a price list.  The ``plans`` package holds the
end-to-end jobs, ``streaming`` their incremental forms.
"""

__version__ = "0.1.0"
