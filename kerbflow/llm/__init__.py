"""Web text preprocessing for language model training.

``html_text``        main-content extraction from web pages
``url_filter``       allowlist and blocklist filtering with a Bloom filter cascade
``quality``          basic quality metrics and per-host boilerplate line detection
``line_dedup``       deduplication of line blocks that appear in an earlier document
``near_dedup``       near-duplicate document clustering
``decontamination``  test-set contamination detection
``toxicity``         model-based toxicity scoring of deobfuscated text
``ngram_scores``     stupid-backoff language model scoring
``sharding``         file sharding in Hilbert curve order over metadata
``packing``          packing of related documents into token sequences

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. ``queries`` applies
each to the tables in a data directory. Nothing else in kerbflow depends on this package.
"""

from kerbflow.operators.workers import register_module_by_value

register_module_by_value(__name__)
