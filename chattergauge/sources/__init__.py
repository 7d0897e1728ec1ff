"""Input tables with their declared schemas, read in batch or as streams."""
