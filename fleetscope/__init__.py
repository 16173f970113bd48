"""fleetscope: container fleet inventory on Spark.

Hosts publish JSON snapshots of their containers, networks and volumes to
topics. fleetscope turns those topic dumps (or live topics) into one typed
record per entity, derives mounts, ports, labels, network endpoints and
container-to-image pairs, keeps running counts per image, and maintains
keyed latest-row inventory tables. Every job is a plain DataFrame function,
so the same logic runs in batch over stored dumps and in Structured
Streaming over live data.

Entry points: ``fleetscope.plans`` (one function per job), ``fleetscope.streaming``
(continuous jobs), ``fleetscope.plans.tables`` (keyed tables) and the command
line ``python -m fleetscope`` (list, explain, run, tables, quarantine, compact,
stream).
"""

__version__ = "0.1.0"
