"""touchline: a Spark-native warehouse for international football results.

Raw (Bronze) tables of match results, goal events, penalty shootouts, team
renames and the 2026 World Cup roster are cleaned into Silver tables, rolled
up into Gold tables, checked by data-quality rules that gate promotion, and
analysed by a set of reports. Everything is expressed with the DataFrame API
so that Catalyst plans it and the work scales with the cluster.

Layout:

* ``sources``    declared Bronze schemas and validated readers
* ``functions``  column-expression builders (parsing, keys, outcomes, folding)
* ``operators``  reusable DataFrame operators (names, joins, stats, merge, DQ,
  sequences, graphs, sketches, models)
* ``plans``      the table builds, the refresh entry point and the reports
* ``streaming``  Structured Streaming ingestion and live aggregates
"""

__version__ = "0.1.0"
