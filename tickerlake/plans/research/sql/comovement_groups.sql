-- uses: returns_matrix_filled, peer_correlations
WITH RECURSIVE links AS (SELECT symbol, peer FROM peer_correlations WHERE round(correlation, 9) >= 0.8),
reached (symbol, member) AS (
    SELECT symbol, symbol FROM returns_matrix_filled
    UNION
    SELECT r.symbol, l.peer FROM reached r JOIN links l ON l.symbol = r.member
)
SELECT symbol, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS link_count
FROM reached GROUP BY symbol
