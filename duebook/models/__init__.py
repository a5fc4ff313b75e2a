"""Predictive models trained on the lender's historical data, each evaluated against a simple baseline."""
