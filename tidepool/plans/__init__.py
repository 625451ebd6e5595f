"""End-to-end jobs that compose operators, sources and sinks."""
