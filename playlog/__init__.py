"""playlog: dashboard tables from a video platform's delivery logs, built on Spark.

The library turns raw session-manager, streaming-server and bandwidth-manager
logs into report tables: on-demand sessions with categorised errors, bandwidth
refusals attributed to congestion or gateway outage, reservations and their
load, and a set of data-quality audits.  Every job is a DataFrame function
without actions, so Catalyst sees one plan per report.
"""

__version__ = "0.1.0"
