"""Table operators: routing, report selection and parsing, casting, merging, checks."""
