"""Historical analytics across batches and master data."""
