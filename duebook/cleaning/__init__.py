"""Cleaning rules for raw operational tables, and the jobs that apply and log them."""
