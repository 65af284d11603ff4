"""Datasets for dashboard panels."""
