"""Correction events: parsing, quarantine, enrichment, keyed upserts and the
checkpointed Structured Streaming jobs that apply them."""
