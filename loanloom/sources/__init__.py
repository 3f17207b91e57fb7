"""Readers for extracts, the account master, lookups and staged deliveries."""
