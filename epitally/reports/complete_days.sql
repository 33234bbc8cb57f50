-- uses: cases_by_date
SELECT * FROM cases_by_date WHERE lab_collection_date < (SELECT max(lab_collection_date) FROM cases_by_date)
