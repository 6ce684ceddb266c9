"""Jobs that load landed files through the bronze, silver and gold layers."""
