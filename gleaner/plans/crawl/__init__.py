"""Bootstrap adoption by site and country, and other analyses of crawl content."""
