"""The detail layer: typed dimension tables and the sales fact table."""
