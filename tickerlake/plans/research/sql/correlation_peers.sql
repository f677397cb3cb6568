-- uses: peer_correlations
SELECT symbol, side,
       (row_number() OVER (PARTITION BY symbol, side
                           ORDER BY round(correlation, 9) * if(side = 'closest', -1, 1), peer))::INTEGER AS peer_rank,
       peer, correlation
FROM (SELECT *, unnest(['closest', 'diversifier']) AS side FROM peer_correlations)
QUALIFY peer_rank <= 5
