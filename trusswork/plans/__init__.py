"""Building blocks for query plans that handle large inputs, data skew and executor loss."""
