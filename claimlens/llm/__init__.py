"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. Its operators share three conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Operators that add columns overwrite input columns of the same name and preserve all others.
  Operators that return a report read only the columns they specify.
- Empty input produces an empty result with the usual schema.
"""
