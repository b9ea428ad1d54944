WITH RECURSIVE links AS MATERIALIZED (SELECT symbol, peer FROM all_correlations WHERE correlation >= 0.7),
reached AS (
    SELECT DISTINCT symbol, symbol AS member FROM bars
    UNION
    SELECT reached.symbol, links.peer FROM reached JOIN links ON links.symbol = reached.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS n_links
FROM reached
GROUP BY symbol
