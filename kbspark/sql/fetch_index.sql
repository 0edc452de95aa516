-- One fetch per index page: ok iff status 200, html only when ok.
SELECT page_id, url, status = 200 AS ok, CASE WHEN status = 200 THEN html END AS html FROM index_pages
