"""Preparing a text corpus for language-model training: archives, cleaning, de-duplication,
mixing, packing, search and scans, each as a Spark operator over whole tables."""
