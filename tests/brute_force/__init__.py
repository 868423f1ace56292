"""Row-by-row reference implementations in plain Python, used to verify the library's results."""
