"""Readers for the raw bulk tables and sinks for curated tables and exports."""

from grantline.sources.raw import clean_strings, read_tsv
from grantline.sources.sinks import export_csv, read_csv_export, scratch_dir, write_json, write_table

__all__ = [
    "clean_strings",
    "export_csv",
    "read_csv_export",
    "read_tsv",
    "scratch_dir",
    "write_json",
    "write_table",
]
