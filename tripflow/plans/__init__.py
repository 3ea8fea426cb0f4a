"""Jobs built from the operators: the batch stages and month-by-month upkeep."""
