"""The jobs: on-site and delivery settlement, per-country loads, report reads and KPIs."""
