SELECT DISTINCT domain FROM page_log WHERE domain IS NOT NULL
