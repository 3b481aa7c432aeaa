"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents and produce one result per input row, regardless of duplicates
or id values. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
Result columns are appended, replacing any input columns of the same name; filters preserve the input
schema. Empty input returns an empty DataFrame with the usual output schema.
"""
