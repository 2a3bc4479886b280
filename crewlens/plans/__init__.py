"""Jobs that connect operators to their sources and sinks. Every job is safe to interrupt and rerun."""
