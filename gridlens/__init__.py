"""gridlens: hourly electricity-grid analytics as Spark DataFrame jobs.

Raw landings of demand, generation-by-fuel, weather and population feeds are
cleaned into keyed tables, joined into one hourly feature table, and feed
reports, demand models, region clustering, anomaly detection and what-if
scoring. Every operator is a ``DataFrame -> DataFrame`` function so that
Catalyst plans the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
