"""Jobs and reports over a landing folder or a warehouse, with SQL statements of the same results."""
