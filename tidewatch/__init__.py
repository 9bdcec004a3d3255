"""tidewatch: anti-money-laundering transaction monitoring on Spark.

The package turns raw bank feeds (customers, accounts, transactions, a
sanctions list and rule configuration) into cleaned silver tables, rule
hits, scored alerts, a star schema, data-quality audit rows and KPI views.
Every operator is a DataFrame -> DataFrame function, so each stage can be
composed, tested on small inputs and run unchanged on a cluster.
"""

__version__ = "0.1.0"
