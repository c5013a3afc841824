"""Windows, joins and counts that stay parallel under data skew."""
