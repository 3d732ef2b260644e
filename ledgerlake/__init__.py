"""ledgerlake: a daily banking warehouse in layers (bronze, silver, gold) on Spark."""
