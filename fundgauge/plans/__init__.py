"""Read-only query plans for staging, the monthly table and downstream reports."""
