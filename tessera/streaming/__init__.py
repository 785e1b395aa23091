"""Stream monitors and ingestion: session rules, device-risk tagging,
replay-safe micro-batch sinks and ordered keyed state."""
