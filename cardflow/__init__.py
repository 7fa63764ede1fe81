"""cardflow: payment-card authorization and settlement as Spark jobs.

The package turns card holders, card products, cards and transaction
history into authorization decisions, settled balances, re-scored customers
and adjusted credit limits. Every step is a DataFrame transformation, so
Catalyst plans it and the work scales with the cluster.

Layout:
    functions   column expressions (ZIP extraction, text casts, JSON codec)
    sources     table, CSV, JDBC and topic readers and writers
    operators   screens, the balance fold, settlement, checks and reports
    streaming   the live authorizer and topic monitors
    plans       composed jobs: settlement runs, full cycles, table loads
    jobs        one function per named job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
