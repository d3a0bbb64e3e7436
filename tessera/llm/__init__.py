"""Operations for building language-model training corpora: filtering, deduplication, formatting and packing."""
