"""DataFrame-to-DataFrame operators: latest rows, type 2 history, control tables, rules, checks, graphs."""
