"""Structured Streaming jobs: incremental enrichment and the crawl monitor."""
