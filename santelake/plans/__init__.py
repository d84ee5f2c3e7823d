"""Query plans: loaders, views, audits, lookups, analytics, deletes and SQL."""
