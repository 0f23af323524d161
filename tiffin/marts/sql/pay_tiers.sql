-- Courier pay by mean rating.
SELECT from_rating::DOUBLE AS from_rating, share, minimum
FROM (VALUES ('-1e300', 0.05, 100), ('4', 0.07, 150), ('4.5', 0.08, 175), ('4.9', 0.10, 200))
    AS tiers (from_rating, share, minimum)
