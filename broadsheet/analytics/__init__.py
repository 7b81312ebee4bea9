"""Analytics over the article archive and the fetch log.

Functions that take ``articles`` expect the flat ``source_id`` and ``source_name`` columns, so they
run on the clean table as well as on freshly decoded rows.
"""
