"""Reports on airplay, the song catalog and scraper health."""
