"""Spark-native company research and startup-success modelling.

The package turns landed collection data (search hits, company profiles,
funding rounds, founder lists, person profiles and the collection call log)
into audited, de-duplicated company tables, and trains, evaluates and
explains classifiers of startup success over the wide modelling table.

Layout:

- ``sources``: table readers, JSON shard import and export, CSV output,
  versioned tables and tables that are upserted by key.
- ``functions``: column-level helpers (seeded hashing, rounding, missing
  value tests, founding-period codes).
- ``operators``: DataFrame jobs over the landed tables: search cohorts,
  enrichment joins, call-log analytics, feature preparation and evaluation.
- ``learn``: MLlib training, tuning, cross-validation and explanation.
- ``streaming``: incremental enrichment and running call-log health.
- ``plans``: end-to-end runs that chain the jobs above.
"""

__version__ = "0.1.0"
