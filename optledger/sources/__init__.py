"""Input table definitions: schemas, storage locations and load timestamp parsing."""
