"""Text preprocessing for language-model training: filtering, deduplication, tokenisation, packing and archives.

The operators take a DataFrame of documents with `doc_id` and `text`. All of them follow the same rules:

- Null text is treated as empty, and text is never truncated.
- Rows with a null id are dropped. Rows are deduplicated by id, keeping the greatest text in sort order.
- Other columns are ignored regardless of name, and empty input produces an empty result.
"""
