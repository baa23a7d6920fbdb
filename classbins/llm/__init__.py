"""Operations for preparing training text: deduplication, scoring, search, packing, extraction and token files."""
