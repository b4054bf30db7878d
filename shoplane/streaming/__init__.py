"""The order stream: bronze, silver and gold layers and their checks."""
