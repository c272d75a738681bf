"""Models trained on cleansed transactions and persisted for later runs."""
