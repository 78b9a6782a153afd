"""Training-data operators: de-duplication, filtering, mixing, sharding and packing of text corpora."""
