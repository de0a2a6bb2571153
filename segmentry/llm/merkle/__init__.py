"""A Merkle manifest that identifies a corpus by a single root digest, and inclusion proofs for its documents."""
