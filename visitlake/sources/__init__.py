"""Data sources and sinks: files, lake layers, the catalog and relational databases."""
