"""Definitions of the cleaned records shared by all jobs, such as uploads, observations and chart entries."""
