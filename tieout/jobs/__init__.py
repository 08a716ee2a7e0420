"""Jobs that write output. Each publishes its tables to a store in one atomic commit, so it is safe to interrupt."""
