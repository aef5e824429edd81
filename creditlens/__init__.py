"""creditlens: credit-exposure analytics for invoice factoring on Apache Spark.

From tables of debtors, invoices and limit changes it rebuilds daily open
balances and the limits in force, recommends and audits credit limits, tracks
exhausted debtors, and reports payment activity, days to pay and client
concentration by day, week and month. Every operator is a DataFrame
transformation over the whole portfolio for an explicit as-of date.
"""

__version__ = "0.1.0"
