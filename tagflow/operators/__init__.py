"""DataFrame operators, grouped by subject: hashtags, accounts, trends, quality,
approximate statistics, the co-occurrence graph and learned models."""
