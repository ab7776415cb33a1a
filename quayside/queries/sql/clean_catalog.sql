SELECT CASE WHEN COLUMNS(*) NOT IN $markers THEN COLUMNS(*) END FROM article_catalog
