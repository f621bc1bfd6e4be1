"""DuckDB SQL reference queries for the file ingestion jobs that can be expressed in SQL."""

RAW_FILE_CHECKSUMS = """
SELECT file_id, octet_length(file_bytes) AS n_bytes, sha256(file_bytes) AS sha256,
       count(*) OVER (PARTITION BY file_bytes) AS copies
FROM raw_files
"""
