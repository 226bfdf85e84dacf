"""Reports for marketing, inventory, logistics and data stewards, computed from silver and gold DataFrames."""
