"""Data sources and storage: schemas, readers and warehouse tables."""
