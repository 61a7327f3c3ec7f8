"""marketspark: stock-market data analytics on Spark.

Price ticks become quotes and one-minute bars, bars and news are loaded into a
star schema with repeatable upserts, a moving-average baseline forecasts the
next close, and dashboard analytics (movers, volume leaders, breadth, live
board) run over all symbols at once.

Layout:
    sources/    declared-schema readers, stream sources, table writers
    functions/  column expressions shared by several operators
    operators/  DataFrame -> DataFrame transforms, one module per domain
    plans/      whole jobs over a folder of tables: read, transform, write
    streaming/  Structured Streaming jobs over the tick log
"""

__version__ = "0.1.0"
