"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

All operators take a DataFrame with `doc_id` (bigint) and `text` (string) and follow these rules:

- Texts are processed in full, and null text is treated as empty. Task memory scales with the
  longest single text, not with corpus size.
- Every input row gets a result, even with duplicate rows or ids. Empty input gives empty output.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Intermediate results are written to `spark.checkpoint.dir`, so they survive executor loss.
"""
