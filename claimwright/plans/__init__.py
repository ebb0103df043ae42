"""Query plan utilities for handling data skew and recovering from executor loss."""
