"""Jobs that turn raw web documents into training text: quality, toxicity,
duplicates, licences, page extraction, decontamination and tokenization."""
