"""Shared helpers for exact arithmetic, calendars, churn rules, text formatting and joins."""
