"""Column functions: URLs, phone numbers, robots rules, HTML selectors and feed files."""
