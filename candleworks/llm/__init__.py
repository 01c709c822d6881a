"""Text preprocessing for language-model training: archives, filtering, deduplication and packing.

Nothing else in the library depends on this package. Its operators take DataFrames with a ``text``
column and usually a ``doc_id``. They share these conventions:

* Null text is treated as empty, and text is never truncated, regardless of length.
* Each row is a separate document, even if its id is null or duplicated.
* Other columns are ignored or passed through unchanged, regardless of their names.
* Empty input produces empty output.
"""
