"""Reports on validators, sentries, builders, forks and accounts, built on the model layer."""
