"""Training-data operators: quality scoring, deduplication, decontamination,
privacy and license scans, and source mixing over a table of documents."""
