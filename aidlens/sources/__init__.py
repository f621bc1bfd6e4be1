"""Input tables, delivered files, output directories and intermediate storage."""
