"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator with a general interface over DataFrames:

* ``language``         – language identification with a byte convolutional network
* ``quality``          – quality scores from random-indexing word vectors and a small network
* ``near_duplicates``  – SimHash fingerprints and the groups that differ in few bits
* ``fingerprints``     – consistent weighted sampling signatures for weighted overlap
* ``decontamination``  – training passages that repeat benchmark items
* ``personal_data``    – e-mail, IP, card and phone spans, with linked mentions
* ``url_rules``        – allow and block rules for URLs, carried along redirects
* ``fixity``           – comparing archive replicas and locating damaged records
* ``mixing``           – repeating and thinning sources to target weights
* ``sharding``         – cutting a corpus into shards of equal size
* ``conversations``    – cheapest repair of conversations with missing, repeated or mislabelled turns
* ``collocations``     – phrases whose words belong together, from sharded FM-indexes
* ``toxicity``         – toxicity scores from boosted trees over lexicon and style features

``components`` finds connected components for the operators that need them, and
``reports`` applies the operators to a folder of tables.
"""
