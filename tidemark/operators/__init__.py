"""DataFrame-to-DataFrame operators: commits, refs, graph walks, stored tables and reports."""
