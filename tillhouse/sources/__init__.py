"""Data sources and sinks: incoming CSV files, storage layers, exports and relational databases."""
