"""Column expressions shared by the jobs: list parsing, dates, titles, text, hashing, money."""
