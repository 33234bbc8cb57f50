-- uses: arrived_labs
SELECT * EXCLUDE (loaded_at) FROM arrived_labs
