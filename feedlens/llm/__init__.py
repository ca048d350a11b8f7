"""Training-data jobs over text corpora: quality, language-model scores, duplicates, licences, secrets, mixing, packing."""
