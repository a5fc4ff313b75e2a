"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise,
null text is treated as empty, each input row produces one output row, and empty input produces empty output.
Other columns are passed through, except that an output column replaces an input column of the same name.
"""
