"""Operators that prepare text, pages and vectors as training data.

Each module holds one operator with its own general interface:

- ``near_dedup``: groups of near-duplicate documents (tensored MinHash).
- ``warc``: WARC archives as a Spark data source, and their writer.
- ``url_filter``: allow/block rules and a character model for URLs.
- ``exact_topk``: exact inner-product search by branch and bound.
- ``language_id``: language prediction with bit-sliced Bloom filters.
- ``secret_scan``: credentials in text, false alarms removed by a forest.
- ``cross_polytope``: approximate nearest neighbours.
- ``substring_dedup``: long passages that repeat across documents.
- ``bpe``: byte-pair encoding and decoding through a distinct-word table.
- ``rank_bpe``: byte-level byte-pair encoding by merge ranks, in two tiers.
- ``vector_codes``: vectors as short codes with learned codebooks.
- ``lexical_search``: ranked search of many queries that share partial scores.
- ``mixing``: sampling sources to target weights.

``queries`` applies them to a folder of tables.
"""
