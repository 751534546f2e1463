"""revwell: subscription-revenue analytics on Spark.

Builds a star schema of contracts, revenue, invoices, payments, usage and
support tickets from raw extracts, and computes lost-revenue, retention,
renewal, churn, risk and health measures on it, as plain DataFrame jobs.
"""
