"""Preparing text corpora for language-model training.

Each module is one operator over a DataFrame of documents, pages or embeddings, with a
``run_*`` function that applies it to a stored table:

* ``toxicity``        -- scores documents with a weighted grammar of insults and threats.
* ``decontamination`` -- finds benchmark passages in documents by winnowed fingerprints.
* ``notices``         -- licence phrases and notices, also misspelt ones.
* ``warc``            -- web archives with repeated payloads stored once.
* ``tokens``          -- token ids in seekable compressed files.
* ``language``        -- language identification by string kernels.
* ``simhash``         -- groups of near-duplicate documents by fingerprint distance.
* ``embeddings``      -- groups of near-duplicate vectors by cosine.
* ``mixing``          -- draws sources in given proportions.
* ``lines``           -- removes lines that many documents repeat.
* ``edits``           -- fingerprints that stay alike when a text is edited.
* ``manifest``        -- proofs that a dataset holds a row.
* ``conversations``   -- a trie of conversations that begin alike.

``common`` holds what they share, ``components`` joins links into groups.
"""
