"""candlewick: technical indicators for daily price bars, computed and served with Spark.

The library turns a raw end-of-day bar feed into clean bars, computes seven
indicators for every ticker in one distributed pass, packs each ticker's
history into one stored row, and answers ticker-and-year dashboard requests
from that store.  Everything is expressed with DataFrame operations so that
Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
