"""Data sources and sinks: schemas, landed files, quote payloads and warehouse tables."""
