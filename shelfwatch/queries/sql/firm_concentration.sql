-- uses: gold_firm_scorecard
WITH ranked AS (
    SELECT initiated_year, recalls AS own, sum(recalls) OVER (PARTITION BY initiated_year) AS total,
        row_number() OVER largest_first AS place, sum(recalls) OVER largest_first AS so_far
    FROM gold_firm_scorecard WHERE firm_key != 'UNKNOWN'
    WINDOW largest_first AS (PARTITION BY initiated_year ORDER BY recalls DESC, firm_key)
)
SELECT initiated_year, count(*) AS firms, sum(own)::BIGINT AS recalls,
    max(own / total) AS top_firm_share,
    sum(own / total) FILTER (place <= 10) AS top_ten_share,
    min(place) FILTER (2 * so_far >= total) AS firms_for_half,
    sum((own / total) ** 2) AS concentration
FROM ranked GROUP BY initiated_year
