"""Reusable DataFrame operators: filters, key checks, ranking, quarantine
rules and keyed loads."""
