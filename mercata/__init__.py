"""mercata: business analytics for five operational domains, built on Spark DataFrames.

Domains: a restaurant loyalty programme, a pizza delivery service, a streaming
subscription service, a retail bank ledger and a weekly retail sales mart.

Layout:
    sources/    table schemas, readers, and a versioned table store for atomic writes
    functions/  Column-level helpers: text cleaning, calendar parts, exact ratios
    operators/  DataFrame -> DataFrame operators, one module per domain plus shared ones
    plans/      jobs that read the raw tables from a folder and run an operator
    streaming/  Structured Streaming jobs that keep results current as rows arrive
"""

__version__ = "0.1.0"
