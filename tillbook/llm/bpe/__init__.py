"""Byte-level BPE that looks up frequent words in a transducer and applies merges to the rest."""
