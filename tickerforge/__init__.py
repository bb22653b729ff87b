"""tickerforge: a Spark-native market-data warehouse for listed banks.

Captured provider responses are extracted into five record sets, loaded into
keyed landing tables run by run, replicated into raw JSON envelope tables,
refined through bronze views and keyed silver tables, and summarised into
monthly gold tables with a data-quality report.  Every step is a DataFrame
transformation that Spark plans and distributes; reads and writes sit at the
edges.
"""

__version__ = "0.1.0"
