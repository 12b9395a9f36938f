"""Operators that prepare text corpora for training language models.

- Tokenization: ``pieces`` (N-best encoding and decoding), ``token_counts`` and ``token_files``.
- Deduplication: ``line_dedup``, ``jaccard`` and ``fingerprints``.
- Quality and privacy: ``host_rules``, ``quality`` (built on ``kneser_ney``) and ``pii``.
- Inspection: ``search`` and ``divergence``.
- Dataset assembly: ``mixing`` and ``chat``.
- ``queries`` runs each operator on the tables in an input folder.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Operators that add columns overwrite input
columns of the same name and leave all others unchanged. Nothing else in the library imports this
package.
"""
