-- Each archived post in its latest version.
SELECT * FROM post_archive
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
