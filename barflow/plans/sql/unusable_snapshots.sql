-- uses: listings
SELECT fetched_at,
    count(*) AS listed_symbols,
    count(*) FILTER (is_candidate) AS candidates,
    count(*) FILTER (is_candidate AND price IS NULL) AS bad_prices,
    if(candidates = 0, 'no_candidates', 'unreadable_price') AS reason
FROM listings
GROUP BY fetched_at
HAVING candidates = 0 OR bad_prices > 0
