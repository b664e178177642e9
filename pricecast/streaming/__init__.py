"""Incremental ingestion: upserts by quote id and continuously revised monthly bars."""
