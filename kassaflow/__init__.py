"""kassaflow: retail-concession settlement and finance ingestion on Spark.

The library turns raw store sales reports, daily delivery sheets, ledger
sheets, work-shift exports, purchase vouchers and vendor bills into invoice
lines and warehouse tables.  Every step is a DataFrame-to-DataFrame function
built from Spark's own SQL functions, joins, windows and aggregates, so that
Catalyst can push filters and projections into the scans and the jobs scale
with the cluster.

Layout:

* ``functions`` - column expressions: locale numbers, currency text, mixed
  dates, week bounds, number text, row hashes.
* ``operators`` - reusable DataFrame operators: last-row-wins lookups,
  ordered patch rules, skew-safe positions and run numbering, block-carry
  forward fill, unpivot/pivot helpers.
* ``sources`` / ``sinks`` - table reads with copy removal, text exports with
  preambles, CSV invoice files, period-replacing and ledgered table writes.
* ``plans`` - the jobs themselves (on-site settlement, delivery settlement,
  per-country ingests, report reads, monthly KPIs).
* ``streaming`` - once-per-file streaming loads with checkpointed progress.
"""

__version__ = "0.1.0"
