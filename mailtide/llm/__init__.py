"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and packing.

Nothing else in the library depends on this package. Its operators share these conventions:

- A document table has an integer `doc_id` and a `text` column. Null text is treated as empty.
- Words are delimited by ASCII whitespace.
- Documents are ordered by `doc_id`, nulls last; "earlier" refers to this order.
- Ids need not be unique. Each input row produces its own output, and identical rows get identical results.
- Other columns pass through, but a result column overwrites an input column of the same name.
"""
