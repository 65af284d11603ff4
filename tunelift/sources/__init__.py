"""Readers for Parquet tables, landing files and topics. All inputs are read with an explicit schema."""
