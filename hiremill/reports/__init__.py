"""Reports on crawl health, data quality and the job market."""
