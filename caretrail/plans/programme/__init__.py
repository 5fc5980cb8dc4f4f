"""Programme evaluation extracts and counts: initiation, tracing, support groups and dispensing."""
