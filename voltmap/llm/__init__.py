"""Operators for preparing language-model training text at scale.

Each module holds one operator over DataFrames of documents, pages or archive
records; `queries` applies them to whole tables of an input folder.  Every
operator takes the columns it needs, ignores further columns, and states in its
docstring what it returns for missing, empty, repeated and very long input.

    resampling          importance resampling towards labelled good text
    line_labels         line sequence labelling (content or boilerplate) and text rules
    near_duplicates     SimHash fingerprints linked through covering-code anchors
    source_mixing       weighted sampling of sources to target shares
    byte_pairs          byte-level BPE encoding and decoding
    token_files         token ids in wavelet-matrix shard files
    archive_captures    web archive records assembled into captures
    url_filter          URL rules and boosted trees on lexical features
    shard_table         constant-time placement of keys on shards
    term_fingerprints   document fingerprints from a band of term frequencies
    collocations        phrases whose words keep company, by sorted suffixes
    decontamination     passages that documents share with benchmark items
    whitening           embeddings along their main components, each with variance 1
"""
