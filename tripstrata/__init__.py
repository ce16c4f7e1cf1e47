"""Spark jobs and queries for ride-hailing trips and the GPS points they report.

Trips are ingested from files or JSON events, refined through bronze, silver and gold tables, and
served to a dashboard and to spatial, fleet and demand analyses.
"""

__version__ = "0.1.0"
