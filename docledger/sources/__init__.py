"""Readers for the ERP tables and the document feeds."""
