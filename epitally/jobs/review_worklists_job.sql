-- uses: address_review
SELECT
    coalesce(
        (SELECT min(lhj) FROM area_zips z WHERE z.zipcode = left(q.zipcode, 5)),
        (SELECT min(lhj) FROM area_cities c WHERE c.city = q.city),
        'unassigned') AS lhj,
    q.*
FROM address_review q
LEFT JOIN (
    FROM address_reviews
    QUALIFY 1 = row_number() OVER (PARTITION BY participant_id ORDER BY reviewed_at DESC, review_id DESC)
) latest ON participant_id = screening_id
WHERE is_resident IS NULL
