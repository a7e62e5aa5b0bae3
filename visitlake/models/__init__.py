"""Models built on the star schema. Each trains on counts of distinct examples, not raw visits."""
