"""tradewind: a PySpark market screening and signal analytics library.

Daily price bars, intraday quote polls and fetched web pages become technical
indicators, entry and exit screens under named parameter presets, walk-forward
backtests, stateful buy/sell alerts and per-subscriber digests -- for every
symbol and preset at once, as DataFrame jobs.

Layout:
    functions/  column-level helpers (rounding, rolling frames, exact means, text)
    sources/    table readers, HTML page extraction, writers and exports
    operators/  DataFrame-to-DataFrame operators (bars, indicators, screens, ...)
    plans/      end-to-end jobs that compose operators and write results
    streaming/  Structured Streaming forms of the intraday jobs
"""

__version__ = "0.1.0"
