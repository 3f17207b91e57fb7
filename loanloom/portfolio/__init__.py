"""Loan portfolio analytics: exposure, movements, cohorts and customer behaviour."""
