"""Sales, merchant and customer reports built on the order fact table."""
