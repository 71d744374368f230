"""Text preprocessing for language-model training: extract, filter, deduplicate, tokenize and pack.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- Each row is a separate document, even if its id is null or duplicated.
- Null text is treated as an empty string.
- Text is never truncated.
- Other columns are ignored, regardless of their names.
- Empty input produces empty output.
"""
