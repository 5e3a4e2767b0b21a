"""Structured Streaming jobs: feed files picked up as they land, and running
totals kept current as shipment rows arrive. All use checkpoints and
exactly-once sinks, so a stopped job resumes without losing or repeating
input."""
