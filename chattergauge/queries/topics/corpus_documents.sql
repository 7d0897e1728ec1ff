-- The corpus files that are labelled documents.
SELECT file_path, split_part(file_path, '/', 1) AS label, file_text AS text, modified_at
FROM corpus_files
WHERE text IS NOT NULL AND label <> ''
  AND len(string_split(file_path, '/')) = 2
  AND ends_with(file_path, '.txt')
  AND split_part(file_path, '/', 2)[1] NOT IN ('.', '_')
