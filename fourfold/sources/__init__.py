"""Reading raw tables, cleaning them into typed tables, and writing files."""
