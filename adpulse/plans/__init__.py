"""The daily job and every report over a data folder, each a function of (spark, data folder)."""
