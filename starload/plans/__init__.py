"""Jobs and reports built from the operators: the sales star schema, change
table audits, replicas and analytics."""
