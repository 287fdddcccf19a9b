"""Column expressions shared by operators: JSON, event time and SSE text."""
