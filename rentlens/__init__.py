"""rentlens: a Spark-native warehouse for short-term rental market data.

Monthly listing scrapes, area lookups and census tables are cleaned into a
silver layer, versioned into a type-2 host history, assembled into a star
schema and summarised in monthly market reports.  Every dataset is a pure
function from DataFrames to a DataFrame (see ``rentlens.plans``); storage,
incremental loads and streaming sit around those functions in
``rentlens.sources`` and ``rentlens.streaming``.
"""

__version__ = "0.1.0"

DEFAULT_AS_OF = "2024-12-31"
