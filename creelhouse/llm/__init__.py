"""Build training data from a crawl: extraction, filtering, deduplication and tokenisation."""
