"""DataFrame-to-DataFrame operators: text analysis, indexing, weighting, search and crawling."""
