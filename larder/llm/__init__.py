"""Prepare language model training data from crawled text.

``quality``          filters documents by similarity to trusted ones
``line_dedup``       drops lines repeated across many documents
``simhash``          groups near-duplicate documents
``suffix_dedup``     removes duplicate byte sequences
``substring_dedup``  removes passages that appear in an earlier document
``decontamination``  detects benchmark questions, including variants with changed numbers and names
``secret_scan``      detects credentials
``language_model``   scores texts with a hidden Markov model
``bpe``              encodes and decodes tokens
``chat``             renders conversations with loss masks

``documents`` defines the input requirements for these operators. Nothing else in the library
depends on this package.
"""
