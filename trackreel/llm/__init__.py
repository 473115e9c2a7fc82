"""Corpus preparation for language-model training: filtering, deduplication, scoring,
extraction, mixing and tokenisation of documents, each as a Spark job."""
