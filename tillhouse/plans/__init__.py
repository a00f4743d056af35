"""Load plans that ingest source files into the raw layer and load the operational layer from it."""
