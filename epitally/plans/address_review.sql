-- uses: flagged_screening
SELECT * FROM flagged_screening WHERE county_city + county_zip < 2
