"""tickloom: market-trade and text analytics as Spark DataFrame jobs.

Raw trade exports become typed deals, daily ranges and OHLC candles; candle
closes become pairwise and lead-lag return correlations; text corpora become
word statistics; cluster job logs become run summaries.  Every job is a lazy
DataFrame plan built from Spark's own expressions, so Catalyst prunes columns,
pushes filters into the Parquet scan and aggregates partially before each
shuffle.
"""

__version__ = "0.1.0"
