"""Column expressions shared by every job: cleaning, numbers, dates, arrays and keys."""
