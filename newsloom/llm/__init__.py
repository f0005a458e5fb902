"""Training corpus preparation: filtering, deduplication, scanning, packing and search.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless an operator
documents otherwise:

- null text is treated as empty, and long texts are never truncated;
- every input row produces a result, and rows with the same id and text produce the same result;
- null ids are passed through like any other id;
- other columns are never read, but are overwritten if they share a name with an output column;
- empty input produces an empty result with the usual schema.
"""
