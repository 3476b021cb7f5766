"""faregrid: a Spark-native trip analytics engine.

Raw meter records go through four layers: ``raw`` (as exported), ``silver``
(validated and typed), ``gold`` (trip fact plus lookup dimensions) and ``mart``
(monthly, payment-method and busiest-zone summaries in exact decimals), with
declarative data checks between the layers.

Subpackages:

* :mod:`faregrid.functions` - column expressions (durations, hour bands, zones, exact rounding).
* :mod:`faregrid.operators` - DataFrame-to-DataFrame steps (rules, projections, joins, marts, checks).
* :mod:`faregrid.sources` - CSV trip files, JDBC, catalog layers, seeds.
* :mod:`faregrid.plans` - table-level jobs (cleaning, star schema, marts, refreshes, incremental runs).
* :mod:`faregrid.streaming` - Structured Streaming versions of ingestion, cleaning and marts.
"""

__version__ = "0.1.0"
