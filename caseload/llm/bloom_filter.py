"""Re-export the warehouse's Bloom filter for the corpus operators."""

from caseload.operators.bloom_filter import BLOCKS, possibly_among

__all__ = ["BLOCKS", "possibly_among"]
