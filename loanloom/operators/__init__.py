"""Reusable DataFrame operators: conform, route, enrich, and skew-resistant joins and sorts."""
