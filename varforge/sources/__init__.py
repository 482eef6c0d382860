"""Table sources and sinks: declared schemas, the effect-pool file, versioned tables."""
