"""Row-by-row reference implementations of every plan in pure Python, independent of the library."""
