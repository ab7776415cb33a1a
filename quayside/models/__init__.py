"""Small Spark ML models that predict values missing from the master data or an extract."""
