-- uses: flagged_screening
SELECT * EXCLUDE (county_city, county_zip) FROM flagged_screening WHERE county_city + county_zip = 2
