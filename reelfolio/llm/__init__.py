"""Corpus preprocessing for model training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with a `text` column and, if they compare documents,
an integer `doc_id`. Unless documented otherwise, each operator:

- returns one row per input row, including duplicates, and no rows for empty input;
- preserves all input columns and adds its own, overwriting any column with the same name;
- processes each text without truncation, treats null text as an empty string, and replaces
  invalid UTF-8 bytes with the replacement character;
- reports zero-based, end-exclusive offsets in code points of the original text.
"""

from reelfolio.parallel import register_pickle_by_value

register_pickle_by_value(__name__)
