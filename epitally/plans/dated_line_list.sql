-- uses: line_list
SELECT * FROM line_list WHERE lab_collection_date IS NOT NULL
