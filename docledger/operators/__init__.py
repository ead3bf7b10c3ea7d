"""Reusable DataFrame operators: versioning, intake, orders, vouchers."""
