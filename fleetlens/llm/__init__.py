"""Preparation of text corpora for training language models: quality rules and
classifiers, duplicate removal, decontamination, licence scans, URL filters,
main-text extraction, sharding and packing."""
