$gold_publications
