"""Vault table definitions and source-to-target mappings."""
