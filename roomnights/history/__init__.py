"""Change history: current-state tables, slowly changing dimensions, incremental refreshes and as-of metrics."""
