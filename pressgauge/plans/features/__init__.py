"""Jobs that join news with prices: labels, features, model tables and their analysis."""
