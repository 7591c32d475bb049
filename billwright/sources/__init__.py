"""Read tables, publish results and store intermediate data on shared storage."""
