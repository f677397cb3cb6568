"""Research on daily price history: the feature file, risk and return, and correlations between symbols."""
