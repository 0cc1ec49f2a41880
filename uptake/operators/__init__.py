"""Reusable DataFrame operators, parameterized by column names and limits."""
