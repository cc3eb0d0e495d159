"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise:

* Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns may
  have any name and never affect the result.
* Null text is treated as an empty string, and text is never truncated.
* Every input row gets a result, so duplicate rows produce duplicate results and empty input
  produces empty output. Rows that share a ``doc_id`` are versions of the same document.
"""
