"""Operators that turn crawled text into training data. No other package depends on them."""
