"""End-to-end jobs that store tables: extract, stage, refresh, upsert."""
