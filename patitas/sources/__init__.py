"""Raw (bronze) tables, CSV ingestion and reference seeds."""
