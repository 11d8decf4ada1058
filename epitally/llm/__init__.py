"""Operators that turn a raw text corpus into training data for language models.

They filter (``language``, ``quality``, ``toxicity``), clean (``html_content``, ``secrets``,
``repeats``), deduplicate (``near_duplicates``, ``decontamination``), order (``mixing``) and encode
(``token_files``). Documents are rows with ``doc_id`` and ``text`` columns. The rest of the library
does not depend on this package.
"""
