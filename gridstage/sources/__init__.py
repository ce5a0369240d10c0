"""Inputs: warehouse folders of Parquet tables and delimited-file scanners."""
