-- uses: pair_correlations
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner
    FROM pair_correlations
    WHERE correlation >= 0.6
),
reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM bars
    UNION
    SELECT r.symbol, l.partner FROM reachable r JOIN links l ON l.symbol = r.member
)
SELECT symbol,
    min(member) AS group_symbol,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reachable.symbol) AS link_count
FROM reachable
GROUP BY symbol
