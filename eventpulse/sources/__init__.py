"""Readers: Parquet tables, headerless event text, zipped update files, manifests, JDBC."""
