"""DataFrame transformations.

``txns`` are valid transactions, as returned by ``cleaning.filter_valid_rows``. They may contain
duplicates: every operator counts a ``txn_id`` once. They are processed in ``(ts, txn_id)`` order.
Operators named ``with_...`` add columns and preserve every input transaction and column.

Operators that process a user's or card's history first take a small ``Sample`` of their input to
find hot keys to split. The input should therefore be materialized or cheap to recompute.
Otherwise, pass a ``sample`` of the table it was filtered from.
"""
